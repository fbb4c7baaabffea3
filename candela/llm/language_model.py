"""Score texts with a context-tree model of bytes, next to a word-count baseline.

The model codes each byte as eight binary decisions. For every decision there
is a tree over the bytes before it, up to DEPTH of them. Each node has a
Krichevsky-Trofimov estimate from its counts, and context-tree weighting mixes
the estimates of all depths by how well each explained the training texts.

Counts grow with the corpus and no task or driver holds them all. Documents
are dealt to blocks; a block sends each distinct key (a byte with its context,
or a word) once, with its count, and gets one value back for it. The trees are
split by the two latest bytes of context; only their top two levels, of 65,792
nodes times 255 decisions at most in total, are gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from candela.llm.texts import chunks, starts, stored
from candela.sources.tables import read_table

DEPTH = 5
BLOCK_BYTES = 12 << 20
SMOOTHING = 0.1
END = b"\n"



class _Words(dict):
    """64-bit names of words, with the top bit set to tell them from byte contexts."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word) | 1 << 63
        return value


def _keys(texts: list[bytes], names: _Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Byte keys and word keys of all texts, each with the bounds of every text.

    A byte key holds the latest byte of context highest, and the byte itself lowest.
    """
    words = [t.lower().split() for t in texts]
    lines = [b" ".join(w) + END for w in words]
    flat = np.frombuffer(b"".join(END * DEPTH + line for line in lines), np.uint8).astype(np.int64)
    at = starts(np.array([len(line) for line in lines], np.int64))
    own = np.ones(len(flat), bool)
    own[(at[:-1] + DEPTH * np.arange(len(lines)))[:, None] + np.arange(DEPTH)] = False
    keys = flat.copy()
    for back in range(1, DEPTH + 1):
        keys[back:] |= flat[:-back] << (8 * (DEPTH + 1 - back))
    keys = keys[own]
    count = np.array([len(w) + 1 for w in words], np.int64)
    coded = np.fromiter((names[w] for own_words in words for w in (*own_words, END)), np.uint64, count.sum())
    return keys, at, coded.view(np.int64), starts(count)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    return _runs(keys[order], counts[order])


def _runs(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a sorted array, with the sums of their counts."""
    if not len(keys):
        return keys, counts
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first)


def _places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted key is in the sorted keys; looked up in order, as near keys are near in memory."""
    order, places = np.argsort(wanted), np.empty(len(wanted), np.int64)
    places[order] = np.searchsorted(keys, wanted[order])
    return places


def _packed(rows: DataFrame) -> DataFrame:
    """The rows with their texts compressed, and the sizes of the texts; texts are most of what is sent."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            texts = [t or b"" for t in columns["text"].to_pylist()]
            columns["text"] = pa.array([pa.compress(t, codec="zstd", asbytes=True) for t in texts], pa.binary())
            yield pa.RecordBatch.from_pydict(columns | {"size": pa.array([len(t) for t in texts], pa.int64())})

    return rows.mapInArrow(pack, StructType([*rows.schema.fields, StructField("size", LongType())]))


def _texts(block: pa.Table) -> list[bytes]:
    return [pa.decompress(t, n, codec="zstd", asbytes=True) for t, n in zip(block["text"].to_pylist(), block["size"].to_pylist())]


def _requests(block: pa.Table) -> pa.Table:
    """Each distinct key of a block with its count in training texts."""
    texts, names, found = _texts(block), _Words(), []
    held = np.array(block["held_out"].to_pylist(), bool)
    for part in chunks(texts):
        keys, at, words, word_at = _keys(texts[part], names)
        trained = (~held[part]).astype(np.int64)
        # Byte keys leave room for a bit that tells whether the text is learned from, so they are sorted with it.
        marked = np.sort(keys << 1 | np.repeat(trained, np.diff(at)))
        found += _runs(marked >> 1, marked & 1), _summed(words, np.repeat(trained, np.diff(word_at)))
    keys, counts = _summed(*map(np.concatenate, zip(*found)))
    return pa.table({"block": pa.array(np.full(len(keys), block["block"][0].as_py()), pa.int32()), "key": keys, "n": counts})


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function by Stirling's series, from six steps above x."""
    product = np.ones_like(x)
    for k in range(6):
        product *= x + k
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(product)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1.0)


def _weighted(own: np.ndarray, below: np.ndarray) -> np.ndarray:
    return np.logaddexp(own, below) - np.log(2)


def _trees(keys: np.ndarray, counts: np.ndarray, top: int) -> list[dict[str, np.ndarray]]:
    """Nodes of all decisions' trees from DEPTH up to depth `top`.

    Each level has the node of every (key, decision) pair, and by node the
    counts, own estimate and weighted probability.
    """
    symbol, levels, below = keys & 255, [], None
    shift = np.arange(8)
    decision = ((1 << shift) | (symbol[:, None] >> (8 - shift))).ravel()
    bit = ((symbol[:, None] >> (7 - shift)) & 1).ravel()
    times = np.repeat(counts, 8)
    for depth in range(DEPTH, top - 1, -1):
        code = np.repeat(keys >> (8 * (DEPTH + 1 - depth)), 8) << 8 | decision
        nodes, node = np.unique(code, return_inverse=True)
        n = [np.bincount(node, times * (bit == b), len(nodes)) for b in (0, 1)]
        own = _log_estimate(*n)
        if below is None:
            weighted = own
        else:
            parent = np.zeros(len(below["weighted"]), np.int64)
            parent[below["node"]] = node
            weighted = _weighted(own, np.bincount(parent, below["weighted"], len(nodes)))
        below = {"node": node, "code": nodes, "zeros": n[0], "ones": n[1], "own": own, "weighted": weighted}
        levels.append(below)
    return levels


def _mixed(levels: list[dict[str, np.ndarray]], bit: np.ndarray) -> np.ndarray:
    """Probability of each decision's bit; a context not seen in training leaves it to the next shorter one."""
    p = None
    for level in levels:
        zeros, ones = level["zeros"][level["node"]], level["ones"][level["node"]]
        own = (np.where(bit == 1, ones, zeros) + 0.5) / (zeros + ones + 1)
        if p is None:
            p = own
        else:
            weight = np.exp(level["own"] - level["weighted"] - np.log(2))[level["node"]]
            p = np.where(seen, weight * own + (1 - weight) * p, own)
        seen = zeros + ones > 0
    return p


def _subtrees(part: pd.DataFrame) -> pd.DataFrame:
    """Counts and weighted probabilities of the nodes at depth two."""
    level = _trees(part["key"].to_numpy(), part["n"].to_numpy(), 2)[-1]
    code = level["code"]
    return pd.DataFrame({"latest": code >> 16, "decision": code & 255, "zeros": level["zeros"], "ones": level["ones"], "weighted": level["weighted"]})


def _top(rows: pd.DataFrame) -> list[dict[str, np.ndarray]]:
    """The levels of depth one and none, from sums over depth two by latest byte and decision."""
    levels = []
    for code in (rows["latest"] * 256 + rows["decision"], rows["decision"]):
        below = levels[-1]["weighted"] if levels else rows["weighted"].to_numpy()
        nodes, node = np.unique(code.to_numpy(), return_inverse=True)
        zeros, ones = (np.bincount(node, rows[c], len(nodes)) for c in ("zeros", "ones"))
        own = _log_estimate(zeros, ones)
        at = node if not levels else np.unique(levels[-1]["code"] & 255, return_inverse=True)[1]
        levels.append({"code": nodes, "zeros": zeros, "ones": ones, "own": own, "weighted": _weighted(own, np.bincount(at, below, len(nodes)))})
    return levels


def _values(counts: DataFrame) -> DataFrame:
    """(key, value): the log10 probability of each byte in its context."""
    # Keys that share their two latest bytes of context form whole subtrees.
    groups = counts.where("key >= 0").groupBy(F.shiftright("key", 8 * (DEPTH - 1)).alias("suffix"))
    nodes = groups.applyInPandas(_subtrees, "latest long, decision long, zeros double, ones double, weighted double")
    sums = nodes.groupBy("latest", "decision").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "weighted")])
    top = _top(sums.toPandas().sort_values(["latest", "decision"]))

    def value(part: pd.DataFrame) -> pd.DataFrame:
        keys = part["key"].to_numpy()
        levels = _trees(keys, part["n"].to_numpy(), 2)
        code = levels[-1]["code"][levels[-1]["node"]]
        for level, wanted in zip(top, (code >> 16 << 8 | code & 255, code & 255)):
            levels.append(level | {"node": np.searchsorted(level["code"], wanted)})
        bit = ((keys[:, None] >> (7 - np.arange(8))) & 1).ravel()
        return pd.DataFrame({"key": keys, "value": np.log10(_mixed(levels, bit)).reshape(-1, 8).sum(1)})

    return groups.applyInPandas(value, "key long, value double")


def scored(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of every row under models learned from the rows where `held_out` is false.

    Texts are sequences of words, A-Z in lower case, and one end. Columns:
    doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by smoothed word counts), score (log10
    probability by the context trees, over the words' bytes with one blank
    between them) and bits_per_byte. An empty or null text is one end.
    """
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), held_out.alias("held_out"))
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(total // BLOCK_BYTES + 1)).cast("int"))
    rows = _packed(rows)
    wanted = stored(rows.groupBy("block").applyInArrow(_requests, "block int, key long, n long"))
    counts = stored(wanted.groupBy("key").agg(F.sum("n").alias("n")))
    seen = counts.where("key < 0 and n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, distinct = int(seen[0]), int(seen[1])
    values = _values(counts).union(counts.where("key < 0").select("key", F.col("n").cast("double")))
    answers = wanted.select("block", "key").join(values, "key")

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        texts, names = _texts(block), _Words()
        keys, values = known["key"].to_numpy(), known["value"].to_numpy()
        order = np.argsort(keys)
        keys, values, out = keys[order], values[order], []
        for part in chunks(texts):
            own, at, words, word_at = _keys(texts[part], names)
            count = values[_places(keys, words)]
            base = np.log10((count + SMOOTHING) / (tokens + SMOOTHING * (distinct + 1)))
            model = np.add.reduceat(values[_places(keys, own)], at[:-1])
            out.append((np.diff(word_at), np.add.reduceat((count > 0).astype(np.int64), word_at[:-1]), np.add.reduceat(base, word_at[:-1]), model, np.diff(at)))
        n, n_known, base, model, size = map(np.concatenate, zip(*out))
        return pa.table({
            "doc_id": block["doc_id"], "held_out": block["held_out"], "n_tokens": n, "n_known": n_known,
            "train_tokens": np.full(len(n), tokens), "base_score": base, "score": model, "bits_per_byte": -model * np.log2(10) / size,
        })

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double, bits_per_byte double"
    )
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document; a tenth of them, chosen by checksum, is held out of training."""
    return scored(read_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
