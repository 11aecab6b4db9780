"""Build and maintain the calendar (date) dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.frames import single_row_frame
from starloom.operators.merge import find_new_members
from starloom.storage.warehouse import Warehouse

# An inclusive (start, end) date range.
Period = tuple[date, date]

# Date range covered by the built-in reporting queries.
CALENDAR_START = date(2024, 1, 1)
CALENDAR_END = date(2025, 12, 31)
REPORTING_PERIOD = (CALENDAR_START, CALENDAR_END)


def build_base_calendar(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build one row per day from `start` to `end` inclusive, with `time_id` starting at 1."""
    days = F.posexplode(F.sequence(F.lit(start), F.lit(end))).alias(
        "place", "calendar_date"
    )
    numbered = (
        single_row_frame(spark)
        .select(days)
        .selectExpr("calendar_date", "place + 1 AS time_id")
    )
    return _with_date_parts(numbered)


def missing_days(calendar: DataFrame, dates: DataFrame) -> DataFrame:
    """Build rows, with the next ids, for the `dates` (a single column) not in the calendar."""
    days = dates.toDF("calendar_date").dropna().distinct()
    new_days = find_new_members(calendar, days, "calendar_date", "time_id")
    return _with_date_parts(
        new_days.withColumn("time_id", F.col("time_id").cast("int"))
    )


def insert_missing_dates(warehouse: Warehouse, dates: DataFrame) -> None:
    """Insert the dates that are not yet in `dim_time`."""
    with warehouse.transaction() as tx:
        tx.append(dim_time=missing_days(tx.read("dim_time"), dates))


def with_time_id(
    df: DataFrame, calendar: DataFrame, date_col: str = "order_date"
) -> DataFrame:
    """Add `time_id` by date. The calendar has one row per day, so it is safe to broadcast."""
    time_ids = calendar.select(F.col("calendar_date").alias(date_col), "time_id")
    return df.join(F.broadcast(time_ids), date_col, "left")


def _with_date_parts(days: DataFrame) -> DataFrame:
    return days.selectExpr(
        "*",
        "year(calendar_date) AS calendar_year",
        "month(calendar_date) AS calendar_month",
        "day(calendar_date) AS calendar_day",
    )
