"""Join documents whose word shingles are similar, by partitioning the hash range.

The range of shingle hashes is cut into segments. Two sets with Jaccard
similarity of at least 0.8 differ in few shingles, so more segments are equal
in both than can be spoilt; it is enough to index some of each set's segments.

* The number of segments follows the size band of a set. A set close to the
  upper end of its band is also indexed in the next one.
* Bands in which at most one shingle can differ take a single segment with all
  its one-deletion neighbours: as cheap as plain segments there, and far fewer
  chance meetings.
* In larger bands a set spends its entries on its largest segments, which meet
  least by chance: as many as can be spoilt and one more. Segments are ranked
  by their content alone, so two similar sets agree on one.

Sets that share an index entry are compared exactly, at first each with one set
under the entry. Where this leaves several components under an entry, its sets
are compared in blocks inside tasks, without a row per pair. Equal sets are
joined beforehand, so copies cost nothing here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.components import components
from candela.llm.texts import ROW, chunks, map_texts, numbered, starts, stored
from candela.sources.tables import read_table

WORDS = 5
#: Percent of the union that must be shared.
ALIKE = 80
#: Mean shingles per segment at the upper end of a band.
PER_SEGMENT = 3.5
#: Sets up to this size use one-deletion neighbours.
SMALL = 12
#: Mean shingles and sets in a block of sets to compare; a task compares two blocks at a time.
BLOCK_SHINGLES, BLOCK_SETS = 500_000, 1000
#: Parts of the hash range in which shingles are counted to rule out pairs.
PARTS = 128


class _Words(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: list[bytes], size: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word shingles, A-Z in lower case.

    A text of fewer words has one for the whole sequence, a text without words none.
    """
    # A table for these texts alone; one that stayed would take a worker's memory in all later work.
    hashes = _Words()
    words = [t.lower().split() for t in texts]
    at = starts(np.array([len(w) for w in words], np.int64))
    flat = np.fromiter((hashes[w] for own in words for w in own), np.uint64, at[-1])
    factor = np.uint64(0x9E3779B97F4A7C15)
    rolled = np.zeros(len(flat), np.uint64)
    for k in range(size):
        rolled[: len(flat) - k] = rolled[: len(flat) - k] * factor + flat[k:]
    rolled = _mix(rolled)
    sets = []
    for first, last in zip(at[:-1], at[1:]):
        if last - first >= size:
            own = np.sort(rolled[first : last - size + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            sets.append(np.array([xxhash.xxh3_64_intdigest(flat[first:last].tobytes(), seed=1)] if last > first else [], np.uint64))
    return sets


def _spoilt(n: int) -> int:
    """Most shingles in which a set of size n can differ from a similar one."""
    return n * (100 - ALIKE) // ALIKE


def index_entries(own: np.ndarray) -> np.ndarray:
    """Entries under which a set is found: any similar set has at least one of them too."""
    n = len(own)
    entries = []
    for band in {n.bit_length(), (n * 100 // ALIKE).bit_length()}:
        seed = np.uint64(band * 0x9E3779B9)
        if 1 << band <= SMALL:
            # At most two shingles differ here: the set, or the sets without one of them, meet.
            total = own.sum(dtype=np.uint64)
            entries.append(_mix(np.concatenate(([total], total - own)) + seed))
            continue
        segments = int((1 << band) / PER_SEGMENT) + 1
        place = ((own >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        sums = np.add.reduceat(own, first)
        codes = _mix(sums ^ _mix(place[first] + seed))
        sizes = np.diff(np.append(first, n))
        need = _spoilt(n) + 1
        if len(codes) < need:
            # Too few segments hold shingles: an equal one may be empty.
            empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), place[first])[: need - len(codes)]
            codes = np.concatenate((codes, _mix(_mix(empty + seed))))
        elif len(codes) > need:
            codes = codes[np.lexsort((codes, -sizes))[:need]]
        entries.append(codes)
    return np.concatenate(entries)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether the sets share ALIKE percent of their union."""
    if 100 * min(len(a), len(b)) < ALIKE * max(len(a), len(b)):
        return False
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * shared >= ALIKE * (len(a) + len(b) - shared)


def _entries(docs: DataFrame) -> DataFrame:
    """(entry, set_id) of every set; a task indexes equal sets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            texts = [t or b"" for t in batch.column(0).to_pylist()]
            for part in chunks(texts):
                codes, ids = [], []
                for own in shingle_sets(texts[part]):
                    name = set_name(own)
                    if len(own) and name not in seen:
                        seen.add(name)
                        codes.append(index_entries(own))
                        ids.append(np.full(len(codes[-1]), name, np.int64))
                if codes:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(codes).view(np.int64)), pa.array(np.concatenate(ids))], names=["entry", "set_id"])

    return docs.select(F.col("text").cast("binary")).mapInArrow(run, "entry long, set_id long")


def set_name(own: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(own.tobytes()) - (1 << 63)


def _sets(docs: DataFrame) -> DataFrame:
    def measure(kept: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        sets = shingle_sets(texts)
        names = [set_name(own) if len(own) else None for own in sets]
        return pa.RecordBatch.from_arrays(
            [kept.column(0), pa.array([len(own) for own in sets], pa.int64()), pa.array(names, pa.int64())], names=["doc_id", "n_shingles", "set_id"]
        )

    return map_texts(docs, measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_id long")


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs (a, b) whose texts are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            for part in chunks([a + b for a, b in zip(left, right)]):
                sets = zip(shingle_sets(left[part]), shingle_sets(right[part]))
                rows = batch.select([0, 1]).slice(part.start, part.stop - part.start)
                yield rows.filter(pa.array([similar(a, b) for a, b in sets], pa.bool_()))

    a = texts.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("text").alias("text_b"))
    sizes = texts.select("set_id", "n")
    near = pairs.join(sizes.toDF("a", "s_a"), "a").join(sizes.toDF("b", "s_b"), "b")
    near = near.where(100 * F.least("s_a", "s_b") >= ALIKE * F.greatest("s_a", "s_b")).select("a", "b")
    return near.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def links_across(sets: list[np.ndarray], component: np.ndarray, block: np.ndarray) -> list[tuple[int, int]]:
    """Enough pairs of similar sets to join all components that such pairs join.

    Sets of one block are only compared if there is no other block.

    Counts of two sets in a part of the hash range differ by no more than the
    sets do, which rules out most pairs before their shingles are compared.
    """
    sizes = np.array([len(own) for own in sets])
    counts = np.stack([np.bincount((own >> np.uint64(57)).astype(np.int64), minlength=PARTS) for own in sets]).astype(np.int32)
    component = component.copy()
    across = block.min() != block.max()
    found = []
    for i in range(len(sets) - 1):
        near = component[i + 1 :] != component[i]
        near &= 100 * np.minimum(sizes[i + 1 :], sizes[i]) >= ALIKE * np.maximum(sizes[i + 1 :], sizes[i])
        if across:
            near &= block[i + 1 :] != block[i]
        rest = np.flatnonzero(near) + i + 1
        apart = np.abs(counts[rest] - counts[i]).sum(axis=1)
        # The union is half of the sizes and the difference together, and the difference at most 100 - ALIKE percent of it.
        for j in rest[(100 + ALIKE) * apart <= (100 - ALIKE) * (sizes[rest] + sizes[i])]:
            if component[j] != component[i] and similar(sets[i], sets[j]):
                found.append((i, int(j)))
                component[component == component[j]] = component[i]
    return found


def _linked_in_blocks(unsettled: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that join components of the sets with the same first in unsettled (first, set_id, component)."""

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(2).to_pylist()
            for part in chunks(own):
                hashes = pa.array([one.tobytes() for one in shingle_sets(own[part])], pa.binary())
                rows = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), hashes], names=["set_id", "n", "shingles"])

    def compare(group: pa.Table) -> pa.Table:
        ids = group["set_id"].to_numpy()
        sets = [np.frombuffer(own, np.uint64) for own in group["shingles"].to_pylist()]
        found = np.array(links_across(sets, group["component"].to_numpy(), group["own"].to_numpy()), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    sized = unsettled.join(texts.select("set_id", "n"), "set_id")
    members = [F.bit_xor(F.xxhash64("set_id")).alias("x"), F.bit_xor(F.xxhash64("set_id", F.lit(1))).alias("y")]
    groups = sized.groupBy("first").agg(F.count(F.lit(1)).alias("sets"), F.sum("n").alias("total"), *members)
    # Groups of the same sets need one comparison.
    groups = groups.groupBy("sets", "total", "x", "y").agg(F.min("first").alias("first"))
    blocks = F.ceil(F.greatest(F.col("total") / BLOCK_SHINGLES, F.col("sets") / BLOCK_SETS)).alias("blocks")
    placed = unsettled.join(groups.select("first", blocks), "first").withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.select("first", "set_id", "component", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    sets = texts.join(unsettled.select("set_id").distinct(), "set_id", "left_semi").mapInArrow(shingled, "set_id long, n long, shingles binary")
    return placed.join(sets, "set_id").groupBy("first", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    Documents link when they share at least 80 percent of the union of their
    shingles; component_id is the smallest doc_id that links lead to. A text
    without words has no shingles and its own doc_id. Rows that repeat a
    doc_id or a text are members of one component.
    """
    sets = stored(_sets(docs))
    # Every set that shares an entry, next to the smallest set under that entry. Most entries have one set only,
    # so they are sent once, in order, and never stored.
    under = Window.partitionBy("entry").orderBy("set_id")
    shared = stored(_entries(docs).withColumn("first", F.first("set_id").over(under)).where("set_id != first").distinct())
    wanted = shared.select("set_id").union(shared.select("first")).distinct()
    one = sets.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n")).join(wanted, "set_id")
    texts = stored(docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(one, "doc_id").select("set_id", "n", "text"))
    links = stored(_linked(shared.select(F.col("set_id").alias("a"), F.col("first").alias("b")).distinct(), texts))
    # Sets that meet under an entry but are in different components so far have yet to be compared.
    label = components(links)
    member = shared.join(label, shared["set_id"] == label["node"], "left").select("entry", "first", "set_id", F.coalesce("component", "set_id").alias("component"))
    split = member.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("entry")
    # A set comes first under many entries. Grouped by it, the others are sent once, not once an entry.
    unsettled = stored(member.join(split, "entry").select("first", "set_id", "component").distinct())
    label = components(links.union(_linked_in_blocks(unsettled, texts)))
    member = sets.join(label, sets["set_id"] == label["node"], "left").withColumn("component", F.coalesce("component", "set_id"))
    member = stored(member.select("doc_id", "n_shingles", "component"))
    least = member.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return member.join(least, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one(docs: DataFrame) -> DataFrame:
    """One row of each component, the one with the smallest doc_id, with all its columns.

    Rows may repeat a doc_id or lack one. Texts without words are alike only if
    they have the same doc_id.
    """
    keyed = numbered(docs)
    found = near_duplicates(keyed.select(F.col(ROW).alias("doc_id"), "text")).withColumnRenamed("doc_id", ROW)
    ids = keyed.select(ROW, "doc_id")
    bare = F.col("n_shingles") == 0
    group = [
        F.when(~bare | F.col("doc_id").isNull(), F.col("component_id")).alias("component"),
        F.when(bare, F.col("doc_id")).alias("id"),
    ]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", ROW))
    kept = found.join(ids, ROW).groupBy(*group).agg(first.alias("first")).select(F.col("first")[ROW].alias(ROW))
    return keyed.join(kept, ROW, "left_semi").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingles and component of near duplicates for every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
