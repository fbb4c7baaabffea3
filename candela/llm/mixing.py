"""Mix sources to target weights by entropy balancing.

Each source gets a token target. Among all document rates between 0 and
`most` that meet it, the balance takes those nearest to one copy each, in
relative entropy. The solution tilts rates exponentially; the tilt of each source is the
root of a convex dual, found by Newton steps over counts of documents by size.
Rates become whole copies by systematic rounding along the sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.texts import ROW, WORD, numbered, stored
from candela.sources.tables import read_table

#: Weights of the sources in code-point order, repeated as needed.
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0
NEWTON_STEPS = 24
#: Rows that one task ranks.
RANKED = 1_000_000


def text_size(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Tokens to take from each source, from rows (source, source_size).

    Weights go to sources in order of their names, null last. No source gives
    more than `most` times its size; what it cannot give is shared among the
    others by weight. That fills sources in the order of size per weight.
    """
    # One row per source: the order and running sums need a single small task.
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (position % len(weights) + 1).cast("int")).cast("double")
    weighed = sizes.withColumn("weight", weight).withColumn("room", most * F.col("source_size"))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    so_far, rest = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    total = share * F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("room").over(so_far), F.lit(0.0))) / F.sum("weight").over(rest)
    levelled = weighed.withColumn("level", level).withColumn("full", F.col("room") <= F.col("weight") * F.col("level"))
    # Past the first source that isn't full, the level stays.
    stay = F.min(F.when(~F.col("full"), F.struct((F.col("room") / F.col("weight")).alias("by"), F.col("level")))).over(Window.partitionBy())
    return levelled.select(
        "source", "source_size",
        F.least("room", F.coalesce(F.col("weight") * stay["level"], F.col("room"))).alias("target"),
    )


def _rate(tilt: Column, most: float) -> Column:
    """Exponentially tilted rate; the tilt grows with size but stays within that of an endless text."""
    return F.least(F.lit(most), F.exp(tilt * F.col("lean")))


def balanced(counts: DataFrame, targets: DataFrame, most: float = MOST, steps: int = NEWTON_STEPS) -> DataFrame:
    """Add `rate` to rows (source, size, documents) so that each source meets its target.

    Newton steps run for all sources at once; a step that leaves the bracket
    of the root is replaced by halving the bracket.
    """
    mean = F.sum(F.col("size") * F.col("documents")).over(Window.partitionBy("source")) / F.sum("documents").over(Window.partitionBy("source"))
    table = stored(
        counts.withColumn("lean", F.coalesce((F.col("size") + mean) / (F.col("size") + 2 * mean), F.lit(1.0)))
    )
    state = targets.select("source", "target", F.lit(0.0).alias("tilt"), F.lit(-60.0).alias("low"), F.lit(60.0).alias("high"))
    for step in range(steps):
        tokens = F.col("size") * F.col("documents") * _rate(F.col("tilt"), most)
        free = F.exp(F.col("tilt") * F.col("lean")) < most
        now = state.alias("s").join(table.withColumnRenamed("source", "of"), F.col("of").eqNullSafe(F.col("source")))
        now = now.groupBy("source", "target", "tilt", "low", "high").agg(
            F.sum(tokens).alias("taken"), F.sum(F.when(free, tokens * F.col("lean")).otherwise(0.0)).alias("slope")
        )
        short = F.col("taken") < F.col("target")
        low, high = F.when(short, F.col("tilt")).otherwise(F.col("low")), F.when(short, F.col("high")).otherwise(F.col("tilt"))
        newton = F.col("tilt") + (F.col("target") - F.col("taken")) / F.when(F.col("slope") > 0, F.col("slope"))
        state = now.select("source", "target", low.alias("low"), high.alias("high"), newton.alias("newton")).select(
            "source", "target", "low", "high",
            F.when((F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high")), F.col("newton"))
            .otherwise((F.col("low") + F.col("high")) / 2).alias("tilt"),
        )
        if step % 6 == 5:
            state = stored(state)
    solved = state.select(F.col("source").alias("of"), "tilt")
    rated = table.join(solved, F.col("of").eqNullSafe(F.col("source")))
    return rated.select("source", "size", "documents", _rate(F.col("tilt"), most).alias("rate"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST, row: str | None = None) -> DataFrame:
    """Copies of each document that the mix takes: one row per input row.

    Columns: doc_id, size (words), source_size, target (tokens of its source),
    copies. An empty text counts 0 words and one copy. Null sources form one
    source. Reruns give equal results. `row` names a column to return as well;
    rows that repeat or lack a doc_id are then told apart by their texts.
    """
    own = [row, F.xxhash64("doc_id", "text").alias("draw")] if row else []
    draw = F.col("draw") if row else F.xxhash64("doc_id")
    sized = stored(docs.select("doc_id", "source", text_size(F.col("text")).alias("size"), *own))
    counts = stored(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents")))
    sizes = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, most))
    rates = balanced(counts, targets, most)
    # Copies of a size are the rounded running sum of rates along the sizes, less the one before.
    along = Window.partitionBy("source").orderBy(F.col("size").desc())
    running = F.sum(F.col("documents") * F.col("rate")).over(along)
    copies = F.round(running).cast("long")
    shares = stored(
        rates.withColumn("until", copies).withColumn("copies", F.col("until") - F.lag("until", 1, 0).over(along))
        .select(F.col("source").alias("of"), F.col("size").alias("each"), "copies", "documents")
    )
    parts = sized.count() // RANKED + 1
    salted = sized.withColumn("salt", F.pmod(draw, F.lit(parts)))
    before = Window.partitionBy("source", "size").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        salted.groupBy("source", "size", "salt").count()
        .select(F.col("source").alias("s"), F.col("size").alias("z"), F.col("salt").alias("t"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    )
    rank = F.row_number().over(Window.partitionBy("source", "size", "salt").orderBy(draw, "doc_id")) - 1
    ranked = salted.withColumn("rank", rank).join(
        earlier, F.col("s").eqNullSafe(F.col("source")) & (F.col("z") == F.col("size")) & (F.col("t") == F.col("salt"))
    )
    place = F.col("rank") + F.col("earlier")
    each = F.floor(F.col("copies") / F.col("documents"))
    extra = F.col("copies") - each * F.col("documents")
    return (
        ranked.join(shares, F.col("of").eqNullSafe(F.col("source")) & (F.col("each") == F.col("size")))
        .withColumn("copies", F.when(F.col("size") == 0, 1).otherwise(each + (place < extra).cast("long")))
        .drop("of")
        .join(targets.withColumnRenamed("source", "of"), F.col("of").eqNullSafe(F.col("source")))
        .select("doc_id", "size", "source_size", "target", F.col("copies").cast("long").alias("copies"), *own[:1])
    )


def repeated(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """The documents as the mix takes them: each row as many times as it has copies."""
    keyed = numbered(docs)
    copies = mixed(keyed, weights, share, most, ROW).select(ROW, F.col("copies").alias("__copies"))
    joined = keyed.join(copies, ROW)
    times = F.explode(F.array_repeat(F.lit(1), F.col("__copies").cast("int")))
    return joined.withColumn("__copy", times).select(*docs.columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    mix = mixed(read_table(spark, folder, "documents"))
    return mix.withColumn("taken", F.col("copies") * F.col("size"))
