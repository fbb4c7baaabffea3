"""Quality rules: short, repetitive and degenerate texts.

Repetition is measured on an enhanced suffix array of each text's words.
Neighbouring suffixes with a long common prefix are the two ends of a repeated
passage; the union of all such passages gives the share of the text that is
repeated, and the longest common prefix gives the longest single repeat.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from candela.llm.suffixes import suffix_array
from candela.llm.texts import BLANKS, chunks, map_texts, starts
from candela.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"

SIGNALS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, longest_repeat long, base_failed boolean, kept boolean"
)


@dataclass(frozen=True)
class Limits:
    """Bounds that a document must keep."""

    min_words: int = 20
    #: Shortest passage, in words, that counts as repeated.
    passage: int = 8
    #: Largest share of the words that may lie in repeated passages.
    repeated_share: float = 0.3
    #: Longest single repeated passage, in words and as a share of the text; both must be passed to reject.
    longest: int = 100
    longest_share: float = 0.2


def _repeats(words: list[list[bytes]], passage: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text: words inside passages that occur twice, and the longest such passage."""
    sizes = np.array([len(w) for w in words], np.int64)
    number: defaultdict[bytes, int] = defaultdict(itertools.count(1).__next__)
    flat = np.fromiter(map(number.__getitem__, itertools.chain.from_iterable(words)), np.int64, sizes.sum())
    # One key closes each text (0) and every key holds its text's number, so no repeat spans two texts.
    at = starts(sizes + 1)
    text = np.repeat(np.arange(len(words)), sizes + 1)
    keys = np.zeros(at[-1], np.int64)
    inside = np.ones(at[-1], bool)
    inside[at[1:] - 1] = False
    keys[inside] = flat
    keys += text * (len(number) + 1)
    order, common = suffix_array(keys)
    long = common >= passage
    covered = np.zeros(at[-1] + 1, np.int64)
    longest = np.zeros(len(words), np.int64)
    for first in (order[np.flatnonzero(long)], order[np.flatnonzero(long) - 1]):
        np.add.at(covered, first, 1)
        np.add.at(covered, first + common[long], -1)
        np.maximum.at(longest, text[first], common[long])
    covered = np.cumsum(covered[:-1]) > 0
    return np.add.reduceat(covered.astype(np.int64), at[:-1]), longest


def _measures(texts: list[bytes], limits: Limits) -> dict[str, np.ndarray]:
    words = [t.split() for t in texts]
    chars, symbols, lines = [], [], []
    for text in texts:
        solid = text.translate(None, BLANKS)
        chars.append(len(solid.decode("utf-8", "replace")))
        symbols.append(len(solid) - len(solid.translate(None, SYMBOLS)))
        filled = [line for line in text.split(b"\n") if line.strip()]
        lines.append(len(filled) - len(set(filled)))
    count = np.array([len(w) for w in words], np.int64)
    repeated, longest = _repeats(words, limits.passage)
    failed = (count < limits.min_words) | (100 * repeated > round(100 * limits.repeated_share) * count)
    too_long = (longest > limits.longest) & (longest > limits.longest_share * count)
    return {
        "n_words": count,
        "word_chars": np.array(chars, np.int64),
        "n_symbols": np.array(symbols, np.int64),
        "n_dup_lines": np.array(lines, np.int64),
        "n_repeat_words": repeated,
        "longest_repeat": longest,
        "base_failed": failed,
        "kept": ~failed & ~too_long,
    }


def quality_signals(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Measures and verdict of each text: one row per input row.

    Counts words, code points in words, symbol characters, lines equal to an
    earlier line that hold a word, words within passages of at least
    `limits.passage` words that occur twice or more, and the longest such
    passage. `base_failed` marks texts that are too short or too repetitive,
    `kept` those that pass every rule. An empty or null text has 0 everywhere
    and fails. Repeated rows each keep their row.
    """

    def measure(kept: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        found = _measures(texts, limits)
        return pa.RecordBatch.from_arrays([kept.column(0), *map(pa.array, found.values())], names=["doc_id", *found])

    return map_texts(docs, measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {SIGNALS}")


def keep_good(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows whose text passes every rule, with all their columns and no shuffle."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            for part in chunks(texts):
                kept = _measures(texts[part], limits)["kept"]
                yield batch.slice(part.start, part.stop - part.start).filter(pa.array(kept))

    return docs.mapInArrow(choose, docs.schema)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return quality_signals(read_table(spark, folder, "documents"))
