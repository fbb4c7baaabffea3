"""Lake layers on Parquet: layers written by Spark, and files that pandas wrote."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions.numeric import epoch_to_timestamp

#: Columns of the files that the single-machine tool keeps in its raw folder.
RAW_FILE = (
    "crypto string, open_time timestamp, open_price string, high_price string, low_price string, close_price string, "
    "volume string, close_time long, market_cap double"
)


def read_raw_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every Parquet file of a raw folder, stacked by column name.

    Files written by different runs may carry different optional columns;
    ``mergeSchema`` reconciles them and missing columns read as NULL.
    """
    return spark.read.option("mergeSchema", True).parquet(path)


def read_pandas_files(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame | None:
    """Parquet files that pandas wrote, each row with its file_name and row_index; None if there are none.

    pandas stores times in nanoseconds, which Spark doesn't read as such. They
    are read as numbers and become timestamps of the same instants, whatever
    unit a file has. Columns that a file lacks read as NULL.
    """
    declared = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    times = {f.name for f in declared if isinstance(f.dataType, T.TimestampType)}
    stored = T.StructType([T.StructField(f.name, T.LongType() if f.name in times else f.dataType) for f in declared])
    try:
        files = spark.read.schema(stored).option("pathGlobFilter", "*.parquet").parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    if not files.inputFiles():
        return None
    columns = [epoch_to_timestamp(F.col(f.name)).alias(f.name) if f.name in times else F.col(f.name) for f in declared]
    return files.select(*columns, "_metadata.file_name", "_metadata.row_index")


def union_series(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates and NULL-filling missing columns."""
    if not frames:
        raise ValueError("nothing to stack")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


SNAPSHOT_JSON = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("image", T.StringType()),
        T.StructField("market_cap_rank", T.IntegerType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("current_price", T.DoubleType()),
        T.StructField("price_change_percentage_24h", T.DoubleType()),
        T.StructField("sparkline_in_7d", T.StructType([T.StructField("price", T.ArrayType(T.DoubleType()))])),
        T.StructField("last_updated", T.TimestampType()),
    ]
)


def read_snapshot_json(spark: SparkSession, path: str) -> DataFrame:
    """Market board polls landed as JSON lists of entries, with a declared schema."""
    return spark.read.schema(SNAPSHOT_JSON).option("multiLine", True).json(path)
