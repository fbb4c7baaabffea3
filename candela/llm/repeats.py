"""Remove passages that an earlier document has too, found with suffix arrays.

A passage of LENGTH bytes is tied to an anchor: of its runs of SEED bytes, the
one with the smallest hash. Equal passages have equal anchors, so only the
surroundings of anchors that several documents share are compared. Whole copies
and stretches known from a smaller document are settled before. The rest is
dealt out by anchor, and each task builds a suffix array over its
share, of the places where a passage starts. Suffixes in one interval of common
prefixes of LENGTH bytes or more are all occurrences of one repeat; all but
those in its first document go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.suffixes import shared_prefixes
from candela.llm.texts import chunks, starts, stored
from candela.sources.tables import read_table

LENGTH = 50
SEED = 24
#: Bytes of text per group of anchors that one task compares at a time.
GROUP_BYTES = 4 << 20
#: Bytes of text per bucket of anchors that one task looks through for shared ones.
BUCKET_BYTES = 64 << 20
#: Bytes of text whose anchors and passages are combined before they are sent on.
CHUNK = 8 << 20


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of each `width` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


def anchors(text: bytes, length: int = LENGTH, seed: int = SEED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first, last): the anchors of all passages, and where the first and last passage with each start."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    rolled, have, factor = data + np.uint64(1), 1, 0x9E3779B97F4A7C15
    # Hashes of 1, 2, 4 ... bytes, then the rest of the seed.
    while have < seed:
        step = min(have, seed - have)
        rolled = rolled[:-step] * np.uint64(pow(factor, step, 1 << 64)) + rolled[step:]
        have += step
    rolled = (rolled ^ (rolled >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    rolled = (rolled ^ (rolled >> np.uint64(32))).view(np.int64)
    least = _sliding(rolled, length - seed + 1, np.minimum)
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    return least[first], first, np.append(first[1:], len(least)) - 1


def _joined(doc: np.ndarray, content: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Table:
    """Spans of documents, where each that continues the one before is joined to it."""
    apart = np.ones(len(doc), bool)
    apart[1:] = (doc[1:] != doc[:-1]) | (content[1:] != content[:-1]) | (begin[1:] > end[:-1]) | (begin[1:] < begin[:-1])
    new = np.flatnonzero(apart)
    last = np.append(new, len(doc))[1:] - 1
    return pa.table({"doc_id": doc[new], "content": content[new], "start": begin[new], "end": end[last]})


def _limited(anchor: np.ndarray, buckets: int) -> np.ndarray:
    """Anchors below buckets * 2**32: the bucket and 32 bits. Different anchors that meet here are only compared in vain."""
    return (anchor.view(np.uint64) % np.uint64(buckets << 32)).view(np.int64)


def _first_of_each(values: np.ndarray) -> np.ndarray:
    """Where the runs of equal values begin."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def _slices(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """The bytes of consecutive runs of values."""
    ends = np.append(first, len(values)).tolist()
    return pa.array([values[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())


def _anchor_rows(docs: DataFrame, buckets: int) -> DataFrame:
    """(bucket, docs, anchors): the documents' anchors, packed in one row per bucket and chunk of texts.

    Of equal texts in a chunk only the smallest document is listed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for part in chunks(texts, CHUNK):
                least: dict[bytes, int] = {}
                for doc, text in zip(ids[part], texts[part]):
                    least[text] = min(doc, least.get(text, doc))
                own = [np.unique(_limited(anchors(t)[0], buckets)) for t in least]
                found = np.concatenate(own)
                doc = np.repeat(np.array(list(least.values()), np.int64), [len(a) for a in own])
                order = np.argsort(found >> 32, kind="stable")
                found, doc = found[order], doc[order]
                first = _first_of_each(found >> 32)
                columns = [pa.array(found[first] >> 32), _slices(doc, first), _slices(found.astype(np.uint32), first)]
                yield pa.RecordBatch.from_arrays(columns, names=["bucket", "docs", "anchors"])

    return docs.select("doc_id", "text").mapInArrow(run, "bucket long, docs binary, anchors binary")


def _shared(bucket: pa.Table) -> pa.Table:
    """(doc_id, anchor): each document's anchors that another document has too."""
    doc = np.frombuffer(b"".join(bucket["docs"].to_pylist()), np.int64)
    anchor = np.frombuffer(b"".join(bucket["anchors"].to_pylist()), np.uint32)
    order = np.argsort(anchor)
    doc, anchor = doc[order], anchor[order]
    first = _first_of_each(anchor)
    several = np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first)
    several = np.repeat(several, np.diff(np.append(first, len(anchor))))
    return pa.table({"doc_id": doc[several], "anchor": anchor[several].astype(np.int64) + (bucket["bucket"][0].as_py() << 32)})


def _surroundings(docs: DataFrame, buckets: int, groups: int) -> DataFrame:
    """For each shared anchor of a document: all passages with it, as one stretch of text.

    A stretch that a smaller document of the same chunk has too is a repeat
    throughout. Such stretches are joined to spans and carry no text, so
    that a common passage sends its text once per chunk.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for rows in chunks(texts, CHUNK):
                found, begin, end, parts = [], [], [], []
                for text, shared in zip(texts[rows], batch.column(2)[rows.start : rows.stop]):
                    own, first, last = anchors(text)
                    own = _limited(own, buckets)
                    keep = np.isin(own, shared.values.to_numpy(zero_copy_only=False))
                    found.append(own[keep])
                    begin.append(first[keep])
                    end.append(last[keep] + LENGTH)
                    parts += [text[a:b] for a, b in zip(begin[-1].tolist(), end[-1].tolist())]
                sizes = [len(a) for a in found]
                doc, content = np.repeat(ids[rows], sizes), np.repeat(batch.column(3).to_numpy()[rows], sizes)
                anchor, begin, end = map(np.concatenate, (found, begin, end))
                group = anchor % groups
                least: dict[bytes, int] = {}
                for text, own in zip(parts, doc.tolist()):
                    least[text] = min(own, least.get(text, own))
                unsettled = np.fromiter(map(least.__getitem__, parts), np.int64, len(parts)) == doc
                settled = _joined(doc[~unsettled], content[~unsettled], begin[~unsettled], end[~unsettled])
                nothing = pa.nulls(len(settled), pa.binary())
                compare = pa.array([t for t, u in zip(parts, unsettled) if u], pa.binary())
                for columns in (
                    [settled["doc_id"], settled["content"], pa.array(settled["doc_id"].to_numpy() % groups), settled["start"], settled["end"], nothing],
                    [doc[unsettled], content[unsettled], group[unsettled], begin[unsettled], end[unsettled], compare],
                ):
                    yield from pa.table(columns, names=["doc_id", "content", "group", "start", "end", "part"]).to_batches()

    return docs.select("doc_id", "text", "anchors", "content").mapInArrow(run, "doc_id long, content long, group long, start long, end long, part binary")


def repeated_starts(parts: list[bytes], docs: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """(part, offset) of each passage of `length` bytes that also starts in a part of a smaller document."""
    number: dict[bytes, int] = {}
    same = np.array([number.setdefault(p, len(number)) for p in parts], np.int64)
    least = np.full(len(number), np.iinfo(np.int64).max)
    np.minimum.at(least, same, docs)
    # Each distinct part goes in once, with the places where a whole passage starts.
    lengths = np.array([len(p) for p in number], np.int64)
    at, inside = starts(lengths - length + 1), starts(lengths)
    owner = np.repeat(np.arange(len(number)), np.diff(at))
    order, interval = shared_prefixes(b"".join(number), np.arange(at[-1]) + (inside - at)[owner], length)
    first = _first_of_each(interval)
    # The smallest document that has the passage at each place of each distinct part.
    holder = np.empty(len(order), np.int64)
    holder[order] = np.repeat(np.minimum.reduceat(least[owner[order]], first), np.diff(np.append(first, len(order))))
    sizes = np.diff(at)[same]
    part = np.repeat(np.arange(len(parts)), sizes)
    offset = np.arange(len(part)) - np.repeat(starts(sizes)[:-1], sizes)
    hit = holder[at[same[part]] + offset] < docs[part]
    return part[hit], offset[hit]


def _spans(group: pa.Table) -> pa.Table:
    settled = group.filter(group["part"].is_null()).select(["doc_id", "content", "start", "end"])
    group = group.filter(group["part"].is_valid())
    if not len(group):
        return settled
    docs, first = group["doc_id"].to_numpy(), group["start"].to_numpy()
    part, offset = repeated_starts(group["part"].to_pylist(), docs)
    begin = first[part] + offset
    return pa.concat_tables([settled, _joined(docs[part], group["content"].to_numpy()[part], begin, begin + LENGTH)])


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, text, kept and spans: each text without the passages that a smaller doc_id has.

    `text` and `kept` are UTF-8 bytes, `spans` the removed runs as (start, end) in
    bytes. Every byte in a LENGTH-byte string that starts in a document with a
    smaller doc_id goes. An empty or null text stays empty; rows with equal
    doc_ids don't affect each other; a null doc_id keeps its text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    total = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    # Rows with equal doc_ids are told apart by their texts.
    docs = docs.withColumn("content", F.xxhash64("text"))
    known = docs.where("doc_id is not null")
    # The first document with each text. All others are copies as a whole.
    firsts = known.groupBy(F.md5("text")).agg(F.min(F.struct("doc_id", "content")).alias("first"))
    firsts = stored(firsts.select("first.*").distinct())
    buckets, groups = total // BUCKET_BYTES + 1, total // GROUP_BYTES + 1
    shared = _anchor_rows(known, buckets).groupBy("bucket").applyInArrow(_shared, "doc_id long, anchor long")
    shared = shared.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")).join(firsts, "doc_id", "left_semi")
    parts = _surroundings(known.join(shared, "doc_id"), buckets, groups)
    found = parts.groupBy("group").applyInArrow(_spans, "doc_id long, content long, start long, end long")
    # A mark without a start says that the document is the first with this text.
    marks = found.unionByName(firsts, allowMissingColumns=True).groupBy("doc_id").agg(F.collect_list(F.struct("content", "start", "end")).alias("marks"))
    own = F.filter("marks", lambda m: m["content"] == F.col("content"))
    spans = F.transform(F.filter(own, lambda m: m["start"].isNotNull()), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))
    # The texts meet both the anchors and the marks by doc_id alone, so that Spark sends them once for both.
    rest = known.join(marks, "doc_id", "left").select(
        "doc_id", "text", F.array_sort(spans).alias("found"), F.exists(own, lambda m: m["start"].isNull()).alias("first")
    )
    rest = docs.where("doc_id is null").select("doc_id", "text").unionByName(rest, allowMissingColumns=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for doc, text, own, first in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "found", "first"))):
                runs: list[dict[str, int]] = []
                if doc is not None and not first and len(text) >= LENGTH:
                    runs.append({"start": 0, "end": len(text)})
                for span in own or ():
                    if runs and span["start"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                    else:
                        runs.append(dict(span))
                edges = [0, *(x for r in runs for x in (r["start"], r["end"])), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(runs)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), pa.array(kept, pa.binary()), pa.array(removed, kind)], names=["doc_id", "text", "kept", "spans"])

    return rest.mapInArrow(cut, "doc_id long, text binary, kept binary, spans array<struct<start:bigint,end:bigint>>")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages of earlier ones, as sizes and a checksum."""
    rest = without_repeats(read_table(spark, folder, "documents"))
    size = F.length("text").cast("long")
    return rest.select(
        "doc_id", size.alias("n_bytes"), (size - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
