"""Parsers for values that source systems store as strings. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Accepted formats for dates, amounts, integers and ID lists.
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
AMOUNT_PATTERN = r"^ *-?[0-9]{1,12}(?:\.[0-9]+)? *\z"
INTEGER_PATTERN = r"^ *-?[0-9]{1,9} *\z"
EPOCH_MILLIS_PATTERN = r"^[0-9]{1,13}\z"
LISTED_ID_PATTERN = r"(?:^|,) *([0-9]{1,18}) *(?=,|\z)"

MILLIS_PER_DAY = 86_400_000


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing existing Columns through."""
    return F.col(value) if isinstance(value, str) else value


def non_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return non_empty(F.trim(text))


def lower_key(text: ColumnOrName) -> Column:
    """Normalize a name or address for matching: trim, lowercase and return null if blank."""
    return F.lower(trim_to_null(text))


def upper_key(text: ColumnOrName) -> Column:
    """Normalize a code for matching: trim, uppercase and return null if blank."""
    return F.upper(trim_to_null(text))


def first_non_empty(*cols: ColumnOrName) -> Column:
    """Return the first string that is neither null nor empty."""
    return F.coalesce(*map(non_empty, cols))


def first_non_zero(*cols: Column, default: int) -> Column:
    """Return the first number that is neither null nor zero, falling back to `default`."""
    return F.coalesce(*(F.nullif(col, F.lit(0)) for col in cols), F.lit(default))


def or_default(value: ColumnOrName, default: object) -> Column:
    """Replace nulls with the literal `default`."""
    return F.coalesce(value, F.lit(default))


def date_text(text: ColumnOrName) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date, ignoring any time and offset."""
    return _extract_match(text, DATE_PATTERN).try_cast("date")


def amount_text(text: ColumnOrName, scale: int = 2) -> Column:
    """Parse a plain decimal number, rounded to `scale` places.

    Values with thousands separators or currency symbols become null.
    """
    return _extract_match(text, AMOUNT_PATTERN).try_cast(f"decimal(18,{scale})")


def integer_text(text: ColumnOrName) -> Column:
    """Parse an integer of at most nine digits."""
    return _extract_match(text, INTEGER_PATTERN).try_cast("int")


def request_date(text: ColumnOrName) -> Column:
    """Parse a client-supplied date: epoch milliseconds (UTC), yyyy-MM-dd or yyyy/MM/dd."""
    epoch_millis = _extract_match(text, EPOCH_MILLIS_PATTERN).cast("bigint")
    date_from_epoch = F.date_from_unix_date(
        F.floor(epoch_millis / MILLIS_PER_DAY).cast("int")
    )
    return F.coalesce(date_from_epoch, date_text(F.translate(text, "/", "-")))


def id_list(text: ColumnOrName) -> Column:
    """Parse a comma-separated list into distinct numeric IDs, skipping invalid tokens."""
    tokens = F.regexp_extract_all(or_default(text, ""), F.lit(LISTED_ID_PATTERN), 1)
    return F.array_distinct(tokens.cast("array<bigint>"))


def format_id_list(ids: ColumnOrName) -> Column:
    """Format an array of IDs as a comma-separated string."""
    return F.array_join(as_column(ids).cast("array<string>"), ",")


def digits(text: ColumnOrName) -> Column:
    """Remove all non-digit characters, e.g. 'SKU-0042' becomes '0042'."""
    return F.regexp_replace(text, "[^0-9]+", "")


def _extract_match(text: ColumnOrName, pattern: str) -> Column:
    return F.regexp_substr(text, F.lit(pattern))
