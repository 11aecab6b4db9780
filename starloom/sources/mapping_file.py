"""Reader for the product mapping file, which maps each MySQL code to its canonical SKU."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.errors import DataError
from starloom.session import materialize

ENTRY_COLUMNS = "entry_id bigint, codigo_alt string, sku string, nombre string"


def read_mapping_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a mapping file, or a folder of files, each containing one JSON array of entries.

    A missing `entry_id` defaults to the entry's position in its file. A mapping too large for one
    file should be split and use explicit IDs. Raises `DataError` if a file is missing or malformed,
    because a partial load would silently unmap products.
    """
    try:
        raw_entries = spark.read.json(
            path, ENTRY_COLUMNS, multiLine=True, mode="FAILFAST"
        )
        entries = materialize(
            raw_entries.selectExpr(
                "*", "_metadata.file_path", "monotonically_increasing_id() AS read_as"
            )
        )
    except AnalysisException as error:
        raise DataError(f"cannot read the mapping at {path}") from error
    except (Py4JJavaError, PySparkException) as error:
        if "MALFORMED_RECORD" not in str(error):
            raise
        raise DataError(
            f"a mapping file at {path} is not a JSON array of entries"
        ) from error
    position = F.row_number().over(Window.partitionBy("file_path").orderBy("read_as"))
    entries_with_ids = entries.withColumn("entry_id", F.coalesce("entry_id", position))
    return entries_with_ids.select(*raw_entries.columns)
