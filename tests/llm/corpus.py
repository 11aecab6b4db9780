"""Synthetic text generators and helpers for the corpus tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

_SYLLABLES = "ka lo mi ne ru sa ti vo ze ña qué ber ön".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(rng: random.Random, word_count: int) -> str:
    return " ".join(words(rng, word_count))


def replace_random_words(rng: random.Random, text: str, count: int) -> str:
    """Replace `count` randomly chosen words in the text with random tokens."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), count):
        tokens[index] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and at most three partitions."""
    return create_df(spark, "doc_id long, text string", enumerate(texts)).coalesce(3)


def column(df: DataFrame, name: str, key: str = "doc_id") -> list:
    """Collect one column as a list, sorted by `key`."""
    return df.select(key, name).toArrow().sort_by(key)[name].to_pylist()


def read_document_texts(folder: str) -> list[str]:
    """Read the document texts in a folder, sorted by `doc_id`."""
    return (
        pq.read_table(Path(folder) / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def run_corpus_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.register(table, pq.read_table(Path(folder) / f"{table}.parquet"))
        return connection.sql(sql).to_arrow_table()


def find_connected_components(
    node_count: int, edges: Iterable[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Return (smallest node ID in the component, degree) for each node, numbered from 0."""
    parents = list(range(node_count))
    degrees = [0] * node_count

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        degrees[src] += 1
        degrees[dst] += 1
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return [(find_root(node), degrees[node]) for node in range(node_count)]
