"""Exported prediction files: CSV with a header, read back with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.schemas import PREDICTIONS

VALUE_COLUMNS = ["actual", "predicted", "error"]


def write_predictions(preds: DataFrame, path: str) -> None:
    """Write ``asset, timestamp, actual, predicted, error`` as CSV with a header."""
    (
        preds.select(*PREDICTIONS.fieldNames())
        .write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(PREDICTIONS)
        .option("header", True)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def summarize_predictions(preds: DataFrame) -> DataFrame:
    """MAE and RMSE of the error column to 4 places, sample count and numeric column count."""
    numeric = sum(1 for f in preds.schema.fields if f.name in VALUE_COLUMNS)
    return preds.agg(
        F.bround(F.avg("error"), 4).alias("mae"),
        F.bround(F.sqrt(F.avg(F.col("error") * F.col("error"))), 4).alias("rmse"),
        F.count(F.lit(1)).alias("samples"),
    ).withColumn("value_columns", F.lit(numeric).cast("int"))
