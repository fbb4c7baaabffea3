"""Tokenise documents and pack them into sequences of a fixed length.

Packing works on the histogram of piece lengths, which has at most as many
entries as a sequence has tokens. Patterns of two or three lengths that fill a
sequence exactly get repeat counts by non-negative least squares against the
histogram; counts are rounded down, and what is left is packed by best fit.
The plan says which ranks of each length go where, so placing the documents is
a join with a small table.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.texts import ROW, map_texts, numbered, stored
from candela.sources.tables import read_table

SEQUENCE = 4096
END = 1
#: Distinct words whose ids a task remembers before it starts afresh.
REMEMBERED = 1_000_000
MARKS = b".,;:!?#*$%&|)"
#: Rows that one task ranks.
RANKED = 1_000_000

#: Per worker and tokenizer file (by checksum): the tokenizer and the ids of words seen so far.
_loaded: dict[str, tuple[object, dict[bytes, bytes]]] = {}


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _word_ids(words: set[bytes], tokenizer, seen: dict[bytes, bytes]) -> None:
    """Add the ids of words; the tokenizer drops blanks and never joins words across them.

    Nor does it join a letter or digit with a mark behind it, so words that
    differ only in such marks at their end are coded once.
    """
    new = [w for w in words if w not in seen]
    if len(seen) + 2 * len(new) > REMEMBERED:
        seen.clear()
        new = words
    marked = {w: _parts(w) for w in new if w[-1] in MARKS}
    marked = {w: parts for w, parts in marked.items() if parts[0][-1:].isalnum()}
    alone = {w for w in new if w not in marked}
    alone.update(part for parts in marked.values() for part in parts if part not in seen)
    _code(alone, tokenizer, seen)
    seen.update((w, seen[stem] + seen[marks]) for w, (stem, marks) in marked.items())


def _parts(word: bytes) -> tuple[bytes, bytes]:
    """A word without the marks at its end, and those marks."""
    stem = word.rstrip(MARKS)
    return stem, word[len(stem) :]


def _code(new: set[bytes], tokenizer, seen: dict[bytes, bytes]) -> None:
    """Add the ids of words that are coded by themselves.

    Words of letters only are coded as one text, which is much cheaper, and
    cut behind the tokens that end a word. Should there be more such tokens
    than words, they are coded one by one like all others.
    """
    texts = {w: w.decode("utf-8", "replace") for w in new}
    plain = [w for w, text in texts.items() if text.isalpha()] if tokenizer.ends is not None else []
    if plain:
        ids = np.array(tokenizer.encode([" ".join(texts[w] for w in plain)])[0].ids, np.uint32)
        cuts = np.flatnonzero(tokenizer.ends[ids]) + 1
        if len(cuts) == len(plain) and cuts[-1] == len(ids):
            raw, cuts = ids.tobytes(), [0, *(4 * cuts).tolist()]
            seen.update(zip(plain, (raw[i:j] for i, j in zip(cuts, cuts[1:]))))
            for w in plain:
                del texts[w]
    seen.update((w, array("I", c.ids).tobytes()) for w, c in zip(texts, tokenizer.encode(list(texts.values()))))


class _Coder:
    """A tokenizer, and which of its ids end a word (None if it doesn't mark them)."""

    def __init__(self, text: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(text)
        mark = json.loads(text)["model"].get("end_of_word_suffix")
        self.ends = None
        if mark:
            vocabulary = self._tokenizer.get_vocab()
            self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True

    def encode(self, texts: list[str]) -> list:
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)


def token_pieces(docs: DataFrame, tokenizer_file: str | None = None, size: int = SEQUENCE, end: int = END) -> DataFrame:
    """Token ids of every document plus the id `end`, cut into pieces of `size` tokens.

    Only a longer document is cut, and only its last piece may be shorter. An
    empty or null text is the one id `end`. Columns: doc_id, piece (from 0),
    start, length, ids (little-endian unsigned 32-bit).
    """
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as f:
        text = f.read()
    name = hashlib.sha256(text.encode()).hexdigest()
    model = docs.sparkSession.sparkContext.broadcast(text)
    tail, width = np.array([end], np.uint32).tobytes(), 4 * size

    def cut(kept: pa.RecordBatch, texts: list[bytes]) -> pa.Table:
        if name not in _loaded:
            _loaded[name] = _Coder(model.value), {}
        tokenizer, seen = _loaded[name]
        words = [t.split() for t in texts]
        _word_ids(set().union(*words), tokenizer, seen)
        rows, piece, start, ids = [], [], [], []
        for row, own in enumerate(words):
            whole = b"".join(map(seen.__getitem__, own)) + tail
            for k, at in enumerate(range(0, len(whole), width)):
                rows.append(row)
                piece.append(k)
                start.append(at // 4)
                ids.append(whole[at : at + width])
        length = [len(i) // 4 for i in ids]
        return pa.table(
            [kept.column(0).take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
            names=["doc_id", "piece", "start", "length", "ids"],
        )

    key = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, cut, f"doc_id {key}, piece int, start long, length long, ids binary")


def _full_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """Triples of lengths (0: none) that fill a sequence; the middle one of three is taken on a grid."""
    present = np.zeros(size + 1, bool)
    present[lengths] = True
    grid = max(1, size // 16)
    found = []
    for middle in [0, *(m for m in range(grid, size, grid) if present[m])]:
        low = np.arange(1, (size - middle) // 2 + 1)
        high = size - middle - low
        ok = present[low] & present[high]
        found.append(np.stack([low[ok], np.full(ok.sum(), middle), high[ok]], 1))
    return np.concatenate(found)


def _repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Non-negative repeats whose use of each length is nearest to its count, by multiplicative updates."""
    goal = counts.astype(float)
    goal[0] = 0
    x = np.full(len(patterns), goal.mean() + 1e-9)
    pull = goal[patterns].sum(1)
    for _ in range(steps):
        used = np.zeros(len(goal))
        for column in patterns.T:
            used += np.bincount(column, x, len(goal))
        used[0] = 0
        x *= pull / np.maximum(used[patterns].sum(1), 1e-12)
    return x


def plan(counts: np.ndarray, size: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """Where each piece goes: (length, first rank, end rank, sequence of the first rank, offset).

    `counts[n]` pieces have length n. Ranks of one entry go to consecutive sequences.
    """
    left, used = counts.astype(np.int64).copy(), np.zeros(size + 1, np.int64)
    slots, sequences = [], 0

    def put(length: int, number: int, sequence: int, offset: int) -> None:
        slots.append((int(length), int(used[length]), int(used[length] + number), int(sequence), int(offset)))
        used[length] += number
        left[length] -= number

    patterns = _full_patterns(np.flatnonzero(left[:size]), size)
    if len(patterns):
        repeats = np.floor(_repeats(patterns, left)).astype(np.int64)
        for i in np.flatnonzero(repeats):
            members = [n for n in patterns[i] if n]
            number = min(int(repeats[i]), *(int(left[n]) // members.count(n) for n in members))
            if number > 0:
                offset = 0
                for n in members:
                    put(n, number, sequences, offset)
                    offset += n
                sequences += number
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)
    has_free = np.zeros(size + 1, bool)
    for length in range(size, 0, -1):
        while left[length]:
            room = length + int(np.argmax(has_free[length:]))
            if has_free[room]:
                first, number = free[room].pop()
                take = min(number, int(left[length]))
                if take < number:
                    free[room].append((first + take, number - take))
                has_free[room] = bool(free[room])
            else:
                room, first, take = size, sequences, -(-int(left[length]) // (size // length))
                sequences += take
            put(length, take, first, size - room)
            if room > length:
                free[room - length].append((first, take))
                has_free[room - length] = True
    return slots


def placed(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces that have doc_id, piece and length.

    `pieces` is read three times, so it should be a stored table. Equal rows
    get places of their own.
    """
    histogram = pieces.groupBy("length").count().collect()  # at most `size` rows
    counts = np.zeros(size + 1, np.int64)
    for row in histogram:
        counts[row["length"]] = row["count"]
    slots = pieces.sparkSession.createDataFrame(
        plan(counts, size), "slot_length long, rank_from long, rank_to long, sequence_from long, offset long"
    )
    parts = int(counts.sum() // RANKED) + 1
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        salted.groupBy("length", "salt").count()
        .select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    )
    rank = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1
    ranked = salted.withColumn("rank", rank).join(offsets, ["length", "salt"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    fits = (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("rank_from")) & (F.col("rank") < F.col("rank_to"))
    # The plan's size depends on the sequence length alone.
    return ranked.join(F.broadcast(slots), fits).select(
        *pieces.columns, (F.col("sequence_from") + F.col("rank") - F.col("rank_from")).alias("sequence_id"), "offset"
    )


def pack(docs: DataFrame, tokenizer_file: str | None = None, size: int = SEQUENCE, end: int = END) -> DataFrame:
    """Token ids of all documents with their places in sequences of at most `size` tokens.

    Pieces are ranked without their ids, which then stream past the places.
    """
    pieces = numbered(token_pieces(docs, tokenizer_file, size, end))
    places = placed(pieces.select(ROW, "doc_id", "piece", "length"), size).select(ROW, "sequence_id", "offset")
    return pieces.join(places.hint("shuffle_hash"), ROW).drop(ROW)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, a checksum of their ids and their places in sequences."""
    pieces = token_pieces(read_table(spark, folder, "documents"))
    return placed(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")))
