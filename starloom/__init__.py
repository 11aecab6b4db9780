"""A multi-store sales warehouse and market-basket library for Apache Spark."""

from starloom.session import build_session
from starloom.sources.landing import Landing
from starloom.storage.warehouse import Warehouse

__all__ = ["Landing", "Warehouse", "build_session"]
