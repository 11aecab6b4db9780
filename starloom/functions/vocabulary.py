"""Canonical warehouse values for source systems, channels, genders and email addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import (
    ColumnOrName,
    as_column,
    lower_key,
    or_default,
    upper_key,
)

# The five source systems, as they appear in the `source_system` column.
MSSQL = "MSSQL_SRC"
MYSQL = "MySQL"
REST = "SUPABASE"
DOCUMENTS = "MongoDB"
GRAPH = "NEO4J"
SQL_STORES = (MSSQL, MYSQL)
RELATIONAL_STORES = (MSSQL, MYSQL, REST)
STORES = (MSSQL, MYSQL, REST, DOCUMENTS, GRAPH)

# Each source system assigns its own IDs, so keys are only unique together with `source_system`.
ORDER_KEY = ("source_system", "order_key")
PRODUCT_KEY = ("source_system", "product_key")
LINE_KEY = ("source_system", "line_key")

# Channels seeded in every warehouse; a channel's ID is its 1-based position.
CHANNELS = ("WEB", "TIENDA", "APP", "PARTNER", "TELEFONO")
CHANNEL_TYPES = {"WEB": "Website", "APP": "App", "PARTNER": "Partner"}

# Gender aliases used by the SQL source systems.
MALE_ALIASES = ("masculino", "m", "hombre")
FEMALE_ALIASES = ("femenino", "f", "mujer")

# Placeholders for missing values.
UNKNOWN = "UNKNOWN"
UNKNOWN_NAME = "SIN_NOMBRE"
UNKNOWN_CATEGORY = "SIN_CATEGORIA"


def label(text: ColumnOrName) -> Column:
    """Normalize a reporting label: trim, uppercase and default to 'UNKNOWN' if blank."""
    return or_default(upper_key(text), UNKNOWN)


def channel_name(text: ColumnOrName) -> Column:
    """Map a source channel to its canonical warehouse name; 'Online' becomes 'WEB'."""
    name = label(text)
    return F.when(name == "ONLINE", "WEB").otherwise(name)


def channel_id(name: ColumnOrName) -> Column:
    """Return the ID of a seeded channel, defaulting to the web channel for any other name."""
    position = F.array_position(F.lit(list(CHANNELS)), as_column(name))
    return F.greatest(position, F.lit(1)).cast("int")


def channel_type(name: ColumnOrName) -> Column:
    """Look up a channel's type by exact name, defaulting to 'Other'."""
    type_map = F.create_map(
        *(F.lit(value) for pair in CHANNEL_TYPES.items() for value in pair)
    )
    return or_default(type_map[as_column(name)], "Other")


def store_priority(source_system: ColumnOrName = "source_system") -> Column:
    """Rank source systems for conflict resolution: relational sources in order, then the rest."""
    position = F.array_position(
        F.lit(list(RELATIONAL_STORES)), as_column(source_system)
    )
    return F.when(position > 0, position).otherwise(len(RELATIONAL_STORES) + 1)


def gender_by_initial(text: ColumnOrName) -> Column:
    """Map a gender to 'M' or 'F' by its first letter (case-insensitive), defaulting to 'O'."""
    initial = F.substring(text, 1, 1)
    return (
        F.when(initial.isin("M", "m"), "M")
        .when(initial.isin("F", "f"), "F")
        .otherwise("O")
    )


def gender_by_word(text: ColumnOrName) -> Column:
    """Map known gender aliases to 'M' or 'F' (e.g. 'Mujer' to 'F'), defaulting to 'O'."""
    gender = lower_key(text)
    return (
        F.when(gender.isin(*MALE_ALIASES), "M")
        .when(gender.isin(*FEMALE_ALIASES), "F")
        .otherwise("O")
    )


def is_valid_email(email: ColumnOrName) -> Column:
    """Check that an email contains '@' and so can identify a customer; false for null."""
    return or_default(as_column(email).contains("@"), False)


def month_label(date_col: ColumnOrName) -> Column:
    """Format a date as 'yyyy-MM'."""
    return F.substring(as_column(date_col).cast("string"), 1, 7)
