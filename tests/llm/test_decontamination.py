"""Benchmark passages in documents, against a search of every window in every text."""

import re

import pytest

from candela.llm.decontamination import item_passages

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, items string"
ITEMS = "item_id long, text string, n_words int"


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text, items, window):
    own, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        for k in range(max(1, len(item) - window + 1) if item else 0):
            part = item[k : k + window]
            for i in range(len(own) - len(part) + 1):
                if own[i : i + len(part)] == part:
                    hit |= set(range(i, i + len(part)))
                    names.add("" if name is None else str(name))
    return len(own), hit, sorted(names)


def check(spark, docs, items, window=3, **limits):
    found = item_passages(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), window, **limits).collect()
    assert len(found) == len(docs)
    pairs = [(name, text) for name, text, _ in items]
    want = sorted((str(i), *map(str, plain_search(text, pairs, window))) for i, text, _ in docs)
    got = []
    for row in found:
        hit = {w for run in row.runs for w in range(run.first, run.last + 1)}
        got.append((str(row.doc_id), str(row.n_words), str(hit), str(row["items"])))
        text = next(t for i, t, _ in docs if i == row.doc_id and plain_search(t, pairs, window)[0] == row.n_words)
        for run in row.runs:
            assert words((text or "")[run.start : run.end]) == words(text)[run.first : run.last + 1]
    assert sorted(got) == want


ODD_DOCS = [
    (1, "Say: THE quick, brown fox! Über-Öl 12 jumps; the quick brown fox", "x"),
    (2, None, None), (3, "", "x"), (4, " .,!\n", "x"), (None, "quick brown fox", "x"),
    (5, "yes", "x"), (5, "no yes 'no'", "x"), (6, "Über Öl", "x"), (7, "a b a b a b c a", "x"), (8, "quick brown quick brown", "x"),
]
ODD_ITEMS = [
    (10, "the quick brown fox", 1), (11, "Yes!", 1), (11, "Öl 12 jumps the", 1), (12, None, 1), (13, "?!", 1), (None, "b a b", 1),
    (14, "the quick brown fox", 1), (14, "the quick brown fox", 1), (15, "a b a b a b", 1),
]


@pytest.mark.parametrize("limits", [{}, {"item_words": 2}, {"item_words": 7}])
def test_equals_plain_search_in_one_or_many_parts(spark, limits):
    check(spark, ODD_DOCS, ODD_ITEMS, **limits)


def test_empty_tables(spark):
    check(spark, ODD_DOCS, [])
    check(spark, [], ODD_ITEMS)


def test_text_longer_than_a_piece(spark, monkeypatch):
    from candela.llm import decontamination

    monkeypatch.setattr(decontamination, "PIECE_BYTES", 5)
    scanner = decontamination.Scanner([("7", words_of("the quick brown fox"))], 3)
    text = "one the quick brown fox two quick brown the quick brown"
    count, runs, names = scanner.scan(text.encode())
    assert (count, [(r["first"], r["last"]) for r in runs], names) == (11, [(1, 4), (8, 10)], ["7"])
    assert [text[r["start"] : r["end"]] for r in runs] == ["the quick brown fox", "the quick brown"]


def words_of(text):
    return text.encode().split()
