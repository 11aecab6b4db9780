"""The channel dimension: five seed channels plus any others found in the source data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.vocabulary import CHANNELS, channel_type
from starloom.operators.frames import literal_frame
from starloom.operators.merge import find_new_members
from starloom.storage.warehouse import Warehouse


def build_seed_channels(spark: SparkSession) -> DataFrame:
    """Build the seed channel rows with their fixed ids."""
    channels = literal_frame(spark, "name", CHANNELS).selectExpr(
        "name", "place + 1 AS channel_id"
    )
    return _with_channel_type(channels)


def build_missing_channels(channels: DataFrame, names: DataFrame) -> DataFrame:
    """Build rows, with the next ids, for the `names` (a single column) not in `channels`."""
    new_channels = find_new_members(
        channels, names.toDF("name").distinct(), "name", "channel_id"
    )
    return _with_channel_type(
        new_channels.withColumn("channel_id", F.col("channel_id").cast("int"))
    )


def insert_missing_channels(warehouse: Warehouse, names: DataFrame) -> None:
    """Insert new channel names into `dim_channel`, seeding the table first if it is empty."""
    with warehouse.transaction() as tx:
        if not tx.writes("dim_channel"):
            tx.replace(dim_channel=build_seed_channels(tx.spark))
        tx.append(dim_channel=build_missing_channels(tx.read("dim_channel"), names))


def _with_channel_type(channels: DataFrame) -> DataFrame:
    return channels.withColumn("channel_type", channel_type("name"))
