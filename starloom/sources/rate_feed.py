"""Parse the central bank's XML feed of Costa Rican colon (CRC) exchange rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import amount_text, date_text
from starloom.operators.ranking import last_per_key

# XML element names and timestamp format used by the feed.
OBSERVATION_FIELD = "INGC011_CAT_INDICADORECONOMIC"
FEED_SCHEMA = f"{OBSERVATION_FIELD} array<struct<DES_FECHA: string, NUM_VALOR: string>>, _corrupt_record string"
_HOUR_MINUTE_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
TIMESTAMP_PATTERN = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_HOUR_MINUTE_PATTERN}:[0-5][0-9][+-]{_HOUR_MINUTE_PATTERN}\z"

HISTORY_KIND = "history"
DAILY_KIND = "daily"


def parse_feed_responses(responses: DataFrame, kind: str) -> DataFrame:
    """Parse responses of the given kind into one row per observation.

    A response with no observations yields a single row. `problem` holds the validation error; it
    is null for valid observations, which always have a `rate_date` and a `rate`.
    """
    parsed = responses.filter(F.col("kind") == kind).withColumn(
        "feed", F.from_xml("body", FEED_SCHEMA, {"ignoreSurroundingSpaces": "false"})
    )
    elements = parsed.select(
        "response_id",
        "fetched_at",
        F.expr("feed IS NULL OR feed._corrupt_record IS NOT NULL").alias("malformed"),
        F.posexplode_outer(f"feed.{OBSERVATION_FIELD}").alias("place", "element"),
    )
    raw_timestamp = F.col("element.DES_FECHA")
    typed = elements.withColumns(
        {
            "rate_date": F.when(
                raw_timestamp.rlike(TIMESTAMP_PATTERN), date_text(raw_timestamp)
            ),
            "rate": amount_text("element.NUM_VALOR", scale=6),
        }
    )
    error_reason = (
        F.when(F.col("malformed"), "malformed_body")
        .when(F.col("place").isNull(), "empty_body")
        .when(F.col("rate_date").isNull(), "unreadable_date")
        .when(F.col("rate").isNull(), "unreadable_rate")
        .when(F.col("rate") <= 0, "rate_not_positive")
    )
    return typed.withColumn("problem", error_reason).drop("malformed", "element")


def get_historical_rates(elements: DataFrame) -> DataFrame:
    """Return the latest valid observation per date, by response and then by position within it."""
    return _get_latest_per_date(_filter_valid(elements))


def daily_rates(elements: DataFrame) -> DataFrame:
    """Like `get_historical_rates`, but use only each response's latest date with a valid rate."""
    latest = last_per_key(
        _filter_valid(elements), "response_id", ["rate_date", -F.col("place")]
    )
    return _get_latest_per_date(latest)


def count_skipped_elements(elements: DataFrame) -> dict[str, int]:
    """Count the skipped response bodies and elements by validation error."""
    skipped = elements.filter("problem IS NOT NULL").select(
        "response_id", "place", "problem"
    )
    return dict(skipped.distinct().groupBy("problem").count().collect())


def _filter_valid(elements: DataFrame) -> DataFrame:
    return elements.filter("problem IS NULL").drop("problem")


def _get_latest_per_date(observations: DataFrame) -> DataFrame:
    latest = last_per_key(
        observations, "rate_date", ["fetched_at", "response_id", "place"]
    )
    return latest.drop("place")
