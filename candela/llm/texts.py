"""Shared helpers: byte views of text columns, and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of text that a task holds as arrays at a time; one longer text is held alone.
CHUNK_BYTES = 2 << 20
BLANKS = b" \t\n\r\x0b\x0c"
# The six blanks as a SQL regular expression for one word.
WORD = r"[^\x20\x09-\x0D]+"
#: Column that tells rows apart, whatever their doc_id.
ROW = "__row"


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under the session's shared checkpoint directory.

    A session without one gets a local temporary folder, which suits a single
    machine only; a cluster session must name a shared directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="candela-")
    return f"{root.rstrip('/')}/candela-tables/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """The rows of df, written once to the shared folder and read back.

    Later steps read the files, so neither a lost executor nor a second use
    repeats the work before this point.
    """
    spark = df.sparkSession
    path = shared_folder(spark)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """The rows of df with a number of their own in column ROW, stored so that it stays the same."""
    return stored(df.withColumn(ROW, F.monotonically_increasing_id()))


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices of about `limit` bytes; a longer text has a slice of its own."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > limit:
            yield slice(start, i)
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def map_texts(
    docs: DataFrame,
    work: Callable[[pa.RecordBatch, list[bytes]], pa.RecordBatch | pa.Table],
    schema: str,
    keep: tuple[str, ...] = ("doc_id",),
    text: str = "text",
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `work(columns kept, texts as UTF-8)` to chunks of documents, in parallel."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(len(keep)).to_pylist()]
            for part in chunks(texts, limit):
                out = work(batch.slice(part.start, part.stop - part.start), texts[part])
                yield from out.to_batches() if isinstance(out, pa.Table) else (out,)

    columns = [F.col(c) for c in keep] + [F.col(text).cast("binary").alias("__text")]
    return docs.select(*columns).mapInArrow(run, schema)


def starts(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive pieces begins, and where the last ends."""
    return np.concatenate(([0], np.cumsum(lengths)))
