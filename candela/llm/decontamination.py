"""Passages of benchmark items in documents, found with an Aho-Corasick automaton.

Texts are compared as words: runs of ASCII letters in either case, digits and
all characters beyond ASCII. The automaton holds every window of consecutive
item words and reads each document once, whatever the number of items.

Items reach the tasks in parts of at most ITEM_WORDS words, each with its own
automaton. A benchmark of usual size is one part; a larger one takes one scan
of the documents for each part, and the finds are joined by document row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.texts import ROW, map_texts, numbered
from candela.sources.tables import read_table

WINDOW = 10
ITEM_WORDS = 200_000
# Bytes of one text that are cut into words at a time.
PIECE_BYTES = 4 << 20
#: What stands for each byte of a text: lower case for letters, a blank for what separates words.
PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
RUNS = "array<struct<first: int, last: int, start: int, end: int>>"

Run = dict[str, int]


def item_parts(items: DataFrame, window: int, limit: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items' words in parts of about `limit` words; longer items are cut, overlapping by a window."""
    part, held = [], 0
    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("binary"))
    for name, text in named.toLocalIterator():
        words = bytes(text or b"").translate(PLAIN).split()
        for first in range(0, max(1, len(words) - window + 1), limit):
            piece = words[first : first + limit + window - 1]
            if part and held + len(piece) > limit:
                yield part
                part, held = [], 0
            part.append((name, piece))
            held += len(piece)
    yield part


class Scanner:
    """Finds the windows of a part's items in texts."""

    def __init__(self, part: list[tuple[str, list[bytes]]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.overlap = window - 1
        owners: dict[tuple[int, ...], set[str]] = {}
        for name, words in part:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[i : i + window]), set()).add(name)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, names in owners.items():
            self.automaton.add_word(key, (len(key), names))
        self.automaton.make_automaton()
        self.empty = not owners

    def scan(self, text: bytes) -> tuple[int, list[Run], list[str]]:
        """Number of words, runs of words inside item windows, and the items' names."""
        plain = text.translate(PLAIN)
        number, spans, names = self.numbers.get, [], set()
        count, tail, at = 0, [], 0
        while at < len(plain):
            end = plain.find(b" ", at + PIECE_BYTES)
            end = len(plain) if end < 0 else end
            ids = [number(w, 0) for w in plain[at:end].split()]
            before = count - len(tail)
            count, at = count + len(ids), end
            ids = tail + ids
            if not self.empty and ids:
                for last, (length, owners) in self.automaton.iter(tuple(ids)):
                    spans.append((before + last - length + 1, before + last))
                    names |= owners
            tail = ids[-self.overlap :] if self.overlap else []
        return count, located(text, plain, joined(spans)), sorted(names)


def joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and adjacent ranges of words made one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(set(spans)):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def located(text: bytes, plain: bytes, spans: list[tuple[int, int]]) -> list[Run]:
    """Ranges of words with the characters (end exclusive) that they take in the original text."""
    if not spans:
        return []
    blank = np.concatenate(([True], np.frombuffer(plain, np.uint8) == 32, [True]))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    # Bytes that continue a character don't count.
    characters = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
    starts, ends = characters[edges[::2]], characters[edges[1::2]]
    return [{"first": a, "last": b, "start": int(starts[a]), "end": int(ends[b])} for a, b in spans]


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs found by several automata, joined where they touch."""
    for batch in batches:
        rows = []
        for runs in batch.column("runs").to_pylist():
            starts = {r["first"]: r["start"] for r in runs}
            ends = {r["last"]: r["end"] for r in runs}
            spans = joined((r["first"], r["last"]) for r in runs)
            rows.append([{"first": a, "last": b, "start": starts[a], "end": ends[b]} for a, b in spans])
        at = batch.schema.get_field_index("runs")
        yield batch.set_column(at, batch.schema.field(at), pa.array(rows, batch.schema.field(at).type))


def item_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, item_words: int = ITEM_WORDS) -> DataFrame:
    """Where documents repeat `window` consecutive words of an item, or a whole shorter item.

    One row per row of docs: doc_id, n_words, runs (ranges of words inside such
    windows, with their character offsets in the text, end exclusive) and items
    (their item_ids as text, sorted; "" for a null one). Null and empty texts
    have no words and match nothing; items with equal ids count as one. Rows
    with equal or null doc_ids stay apart.
    """
    spark = docs.sparkSession
    types = pa.list_(pa.struct([(name, pa.int32()) for name in ("first", "last", "start", "end")]))

    def scan(source: DataFrame, part: list, keep: tuple[str, ...]) -> DataFrame:
        shared = spark.sparkContext.broadcast(part)
        held: list[Scanner] = []

        def work(batch: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
            if not held:
                held.append(Scanner(shared.value, window))
            counts, runs, names = zip(*map(held[0].scan, texts))
            found = [pa.array(counts, pa.int64()), pa.array(runs, types), pa.array(names, pa.list_(pa.string()))]
            return pa.RecordBatch.from_arrays([batch.column(i) for i in range(len(keep))] + found, [*keep, "n_words", "runs", "items"])

        kept = ", ".join(f"{c} {source.schema[c].dataType.simpleString()}" for c in keep)
        return map_texts(source, work, f"{kept}, n_words long, runs {RUNS}, items array<string>", keep)

    parts = item_parts(items, window, item_words)
    first, second = next(parts), next(parts, None)
    if second is None:
        return scan(docs, first, ("doc_id",))
    rows = numbered(docs.select("doc_id", "text"))
    found = scan(rows, first, (ROW, "doc_id")).union(scan(rows, second, (ROW, "doc_id")))
    for part in parts:
        found = found.union(scan(rows, part, (ROW, "doc_id")))
    together = found.groupBy(ROW).agg(
        F.any_value("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
        F.flatten(F.collect_list("runs")).alias("runs"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    ).drop(ROW)
    return together.mapInArrow(_combined, together.schema)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how much of it repeats benchmark items and which ones."""
    found = item_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("runs") > 0).alias("contaminated"), "runs",
    )
