"""Row positions and blocked layouts for long keyed series.

A window partitioned only by the series key puts each whole series in one
task. For long or skewed series these helpers number the rows of every
series without such a window and cut each series into blocks of a fixed
number of rows, copying the look-back rows a frame needs into the next block.
A window partitioned by (key, block) then sees every frame whole, and every
block is a separate task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.timeparts import utc_date


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def with_row_index(df: DataFrame, key, time: str, rn: str = "_rn", tie=()) -> DataFrame:
    """Add the zero-based position of each row in its series, ordered by ``time``
    (then the ``tie`` columns).

    Rows are counted per (key, UTC day); the cumulative counts of earlier days
    (a small table) give each day's offset, and a row number within the day
    completes the position. ``key`` may be one column or several.
    """
    keys = _keys(key)
    ties = _keys(tie) if tie else []
    day = "_rn_day"
    dated = df.withColumn(day, utc_date(time))
    counts = dated.groupBy(*keys, day).agg(F.count(F.lit(1)).alias("_rn_n"))
    w_days = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, day, F.coalesce(F.sum("_rn_n").over(w_days), F.lit(0)).alias("_rn_off")
    )
    w_in_day = Window.partitionBy(*keys, day).orderBy(time, *ties)
    return (
        dated.join(offsets, [*keys, day])
        .withColumn(rn, (F.col("_rn_off") + F.row_number().over(w_in_day) - 1).cast("long"))
        .drop(day, "_rn_off")
    )


def neighbor(df: DataFrame, key, rn: str, offset: int, cols: dict[str, str]) -> DataFrame:
    """Attach columns of the row ``offset`` positions away in the same series.

    ``cols`` maps a source column to its new name; rows without such a
    neighbour get NULLs. The equi-join on (key, position) hash-partitions by
    the position too, so a long series spreads over every task.
    """
    keys = _keys(key)
    other = df.select(
        *[F.col(k).alias(f"_nb_{k}") for k in keys],
        (F.col(rn) - offset).alias("_nb_rn"),
        *[F.col(src).alias(dst) for src, dst in cols.items()],
    )
    cond = [df[k] == other[f"_nb_{k}"] for k in keys] + [df[rn] == other["_nb_rn"]]
    return df.join(other, cond, "left").drop(*[f"_nb_{k}" for k in keys], "_nb_rn")


def blocked(
    df: DataFrame,
    rn: str,
    block_rows: int,
    lookback: int,
    block: str = "_block",
    own: str = "_own",
) -> DataFrame:
    """Assign rows to blocks of ``block_rows`` and copy the last ``lookback``
    rows of each block into the next one (flagged ``own = false``)."""
    if lookback >= block_rows:
        raise ValueError("block_rows must exceed the look-back")
    b = F.floor(F.col(rn) / block_rows).cast("long")
    tail = F.col(rn) - b * block_rows >= block_rows - lookback
    copies = F.when(
        tail,
        F.array(
            F.struct(b.alias("b"), F.lit(True).alias("o")),
            F.struct((b + 1).alias("b"), F.lit(False).alias("o")),
        ),
    ).otherwise(F.array(F.struct(b.alias("b"), F.lit(True).alias("o"))))
    return (
        df.withColumn("_copies", copies)
        .withColumn("_copy", F.explode("_copies"))
        .withColumn(block, F.col("_copy.b"))
        .withColumn(own, F.col("_copy.o"))
        .drop("_copies", "_copy")
    )
