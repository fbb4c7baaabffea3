"""Vector codes against a plain version that evaluates every distance."""

import hashlib
import math
import random

import pytest

from candela.llm import vector_codes

ROWS = "vec_id long, embedding array<float>, label int, cells string, code string"


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes and errors by vec_id and the final codebooks, evaluating all distances."""
    kept = [(i, [math.floor(4096 * x) for x in v]) for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = -(-max((len(v) for _, v in kept), default=0) // parts)
    kept = sorted((i, v + [0] * (parts * width - len(v))) for i, v in kept)
    cut = [[v[p * width : (p + 1) * width] for _, v in kept] for p in range(parts)]
    books = [own[:entries] for own in cut]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for part in cut[p]:
                groups.setdefault(nearest(part, books[p])[1], []).append(part)
            books[p] = [[sum(c) // len(c) for c in zip(*groups[k])] if k in groups else entry for k, entry in enumerate(books[p])]
    found = [[nearest(cut[p][n], books[p]) for p in range(parts)] for n in range(len(kept))]
    return [(i, [k for _, k in f], sum(d for d, _ in f)) for (i, _), f in zip(kept, found)], books


def vectors(count, length, seed, steps=None):
    rnd = random.Random(seed)
    pick = (lambda: rnd.choice(steps)) if steps else (lambda: rnd.gauss(0, 0.2))
    # Thirty-two-bit values, as the table holds them.
    import numpy as np

    return [(i, [float(np.float32(pick())) for _ in range(length)], rnd.choice([1, 2, None])) for i in range(count)]


CASES = {
    "many": vectors(300, 32, 1),
    "ties": vectors(120, 16, 2, steps=[0.0, 0.25, -0.25]),
    "few": vectors(5, 16, 3),
    "uneven lengths": vectors(20, 12, 4) + [(90, [0.5], 1), (91, [], 1)],
    "odd": vectors(40, 16, 5) + [
        (50, None, 1), (51, [None] * 16, 1), (52, [math.nan] * 16, 2), (53, [math.inf] + [0.0] * 15, 2), (1, [0.5] * 16, None), (1, [0.5] * 16, None),
    ],
    "all equal": [(i, [0.125] * 8, 1) for i in range(30)],
}


@pytest.mark.parametrize("name", CASES)
def test_equals_plain_version(spark, name):
    rows = CASES[name]
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], ROWS).repartition(3)
    codes, books = vector_codes.compressed(frame)
    want, want_books = plain_codes(rows)
    assert books.tolist() == want_books
    assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == sorted(want)


def test_no_usable_vectors(spark):
    codes, books = vector_codes.compressed(spark.createDataFrame([(1, None, 1, "", "")], ROWS))
    assert codes.count() == 0 and books.size == 0


def test_report_sums_errors_of_equal_labels(spark, tmp_path):
    rows = CASES["odd"]
    spark.createDataFrame([(*r, "x", "y") for r in rows], ROWS).write.parquet(str(tmp_path / "embeddings.parquet"))
    want, books = plain_codes(rows)
    labels = {}
    for i, v, label in rows:
        labels.setdefault(i, []).append(label)
    got = vector_codes.vector_codes(spark, str(tmp_path)).collect()
    assert len(got) == len(want)
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    assert {r.codebooks_sha256 for r in got} == {digest}
    codes = {i: "".join(f"{k:02x}" for k in code) for i, code, _ in want}
    assert all(r.code == codes[r.vec_id] for r in got if r.vec_id != 1)
    totals = {r.label_error for r in got}
    per_label = {}
    for (i, _, error), label in ((w, labels[w[0]][0]) for w in want if w[0] != 1):
        per_label[label] = per_label.get(label, 0) + error
    ones = sorted(error for i, _, error in want if i == 1)
    assert sum(totals) == sum(per_label.values()) + sum(ones)
