"""Corpus operators against plain Python versions, on small made-up documents."""

from __future__ import annotations

import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from candela.llm import fingerprints, language_model, licences, mixing, neardup, packing, quality, repeats, secrets, suffixes, webpages

WORDS = [f"{a}{b}" for a in ("mo", "ta", "ri", "su", "ke") for b in ("lan", "dor", "vis", "pet", "gum", "é")]


def prose(rnd: random.Random, n: int) -> str:
    return " ".join(rnd.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rnd = random.Random(5)
    out: dict[int, str | None] = {i: prose(rnd, rnd.choice([3, 6, 9, 40, 200])) for i in range(40)}
    long = prose(rnd, 3000)
    out |= {50: long, 51: long, 52: long + " " + prose(rnd, 300), 53: "", 54: None, 55: " \n\t", 56: "One", 57: "one"}
    for i in range(60, 90):  # near copies of one text, some too far from it
        words = out[50].split()[:300]
        for _ in range(rnd.choice([1, 3, 6, 12])):
            words[rnd.randrange(300)] = "other"
        out[i] = " ".join(words)
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Clashing and extra columns must not matter.
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, blob string, length int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def test_near_duplicates_equal_all_pairs(docs, empty, texts):
    sets = {}
    for i, t in texts.items():
        w = [x.lower() for x in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] < root[b]:
                    root[b], changed = root[a], True
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in neardup.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert neardup.near_duplicates(empty).count() == 0


def test_families_of_texts_are_compared_in_blocks(spark, monkeypatch):
    # One passage in all texts, whose other parts are alike in pairs only.
    monkeypatch.setattr(neardup, "BLOCK_SETS", 7)
    rnd = random.Random(8)
    passage, rows = prose(rnd, 60), []
    for i in range(40):
        own = [rnd.choice(WORDS) for _ in range(rnd.choice([20, 30, 60]))]
        rows += [(2 * i, f"{passage} {' '.join(own)}"), (2 * i + 1, f"{passage} {' '.join([*own[:-1], 'other'])}")]
    sets = dict(zip((i for i, _ in rows), neardup.shingle_sets([t.encode() for _, t in rows])))
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if root[a] != root[b] and neardup.similar(sets[a], sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = {r["doc_id"]: r["component_id"] for r in neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == root and len(set(root.values())) > 20


def test_links_within_a_block_join_what_all_pairs_join():
    rnd = np.random.default_rng(3)
    base = rnd.integers(0, 1 << 63, 300, dtype=np.uint64)
    sets = [np.unique(np.where(rnd.random(300) < part, rnd.integers(0, 1 << 63, 300, dtype=np.uint64), base)) for part in rnd.uniform(0, 0.15, 60)]
    links = neardup.links_across(sets, np.arange(60), np.zeros(60, int))
    assert all(neardup.similar(sets[a], sets[b]) for a, b in links)

    def joined(pairs):
        root = list(range(60))
        for a, b in pairs:
            root = [root[a] if r == root[b] else r for r in root]
        return {frozenset(i for i in range(60) if root[i] == r) for r in root}

    assert joined(links) == joined((a, b) for a in range(60) for b in range(a) if neardup.similar(sets[a], sets[b]))


def test_index_entries_of_near_duplicates_are_not_stored(docs, monkeypatch):
    kept, stored = [], neardup.stored

    def watched(df):
        kept.append(df.columns)
        return stored(df)

    monkeypatch.setattr(neardup, "stored", watched)
    neardup.near_duplicates(docs)
    assert kept and ["entry", "set_id"] not in kept


def test_one_row_of_near_duplicates_stays_whatever_the_ids(spark):
    rnd = random.Random(4)
    a, b, c, d = (prose(rnd, 40) for _ in range(4))
    rows = [(5, a), (5, a), (5, b), (7, b), (None, c), (None, d), (None, a), (8, ""), (8, ""), (None, None)]
    got = neardup.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, got)) == Counter([(5, a), (5, b), (None, c), (None, d), (8, ""), (None, None)])


def test_similar_sets_share_an_index_entry():
    rnd = np.random.default_rng(3)
    for n in [1, 2, 3, 4, 5, 6, 7, 8, 9, 13, 16, 31, 60, 130, 700]:
        for _ in range(20):
            a = np.unique(rnd.integers(0, 2**64, n, np.uint64))
            extra = rnd.integers(0, n // 4 + 1)
            b = np.unique(np.concatenate((a, rnd.integers(0, 2**64, extra, np.uint64))))
            c = np.unique(np.concatenate((a[n // 9 :], rnd.integers(0, 2**64, n // 9, np.uint64))))
            for other in (b, c):
                if neardup.similar(a, other):
                    assert np.intersect1d(neardup.index_entries(a), neardup.index_entries(other)).size


def test_repeats_equal_a_scan_of_all_windows(docs, empty, texts):
    seen: dict[bytes, int] = {}
    want = {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if seen.setdefault(data[k : k + 50], i) < i:
                gone[k : k + 50] = b"\1" * 50
        want[i] = bytes(b for b, g in zip(data, gone) if not g)
    assert {r["doc_id"]: bytes(r["kept"]) for r in repeats.without_repeats(docs).collect()} == want
    assert repeats.without_repeats(empty).count() == 0


def test_rows_that_repeat_a_number_lose_only_what_smaller_ones_have(spark):
    rnd = random.Random(8)
    first, second = prose(rnd, 60), prose(rnd, 60)
    rows = [(3, first), (5, first), (5, second), (5, second), (7, "so " + second), (None, first)]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(3, first), (5, ""), (5, second), (5, second), (7, "so "), (None, first)]
    assert sorted((str(r["doc_id"]), bytes(r["kept"]).decode()) for r in got) == sorted((str(i), t) for i, t in want)


def test_texts_are_sent_once_to_find_and_to_cut_repeats(spark, capsys):
    rnd = random.Random(9)
    passage = prose(rnd, 30)
    docs = spark.createDataFrame([(i, f"{prose(rnd, 20)} {passage}") for i in range(20)], "doc_id long, text string")
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rest = repeats.without_repeats(docs)
        assert sum(len(r["spans"]) > 0 for r in rest.collect()) == 19
        rest.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    assert "ReusedExchange" in capsys.readouterr().out


def test_suffixes_in_one_interval_share_their_prefix():
    text = bytes(np.random.default_rng(5).integers(97, 99, 3000, np.uint8)) + b"ab" * 40
    begin = np.arange(len(text) - 19)
    for length in (8, 13, 20):
        order, interval = suffixes.shared_prefixes(text, begin, length)
        found = [text[i : i + length] for i in order]
        assert found == sorted(text[i : i + length] for i in begin)
        assert interval.tolist() == [found.index(f) for f in found]


def test_quality_counts_and_verdicts(spark, empty):
    rnd = random.Random(1)
    fresh, again = " ".join(f"w{i}" for i in range(100)), prose(rnd, 10)
    rows = [(1, fresh), (2, " ".join([again] * 5)), (3, "too short"), (4, None), (5, "a # b\na # b\n \n"), (5, fresh)]
    got = {(r["doc_id"], r["n_words"]): r for r in quality.quality_signals(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1, 100]["kept"] and got[5, 100]["kept"] and not got[4, 0]["kept"]
    assert got[2, 50]["n_repeat_words"] == 50 and got[2, 50]["longest_repeat"] == 40 and got[2, 50]["base_failed"]
    assert (got[5, 6]["n_symbols"], got[5, 6]["n_dup_lines"], got[5, 6]["word_chars"]) == (2, 1, 6)
    assert quality.keep_good(empty).columns == empty.columns and quality.keep_good(empty).count() == 0


def test_packing_places_every_token_once(docs, empty, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    whole, rooms = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, size=256).orderBy("doc_id", "piece").collect():
        assert r["start"] == len(whole[r["doc_id"]])
        whole[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        rooms[r["sequence_id"]].append((r["offset"], r["length"]))
    assert whole == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    for own in rooms.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 256
    assert len(rooms) <= -(-sum(map(len, whole.values())) // 256) + 1
    assert packing.pack(empty).count() == 0


def test_token_ids_are_not_sorted_to_be_packed(spark, capsys):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (2, None)], "doc_id long, text string")
    packed = packing.pack(docs)
    packed.explain("formatted")
    sorts = re.findall(r"^\(\d+\) (?:Sort|Window)\b.*\nInput.*", capsys.readouterr().out, re.M)
    assert sorts and not [s for s in sorts if "ids#" in s]
    assert packed.count() == 3 and packed.columns == ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]


def test_sources_meet_their_targets(docs, empty):
    rows = mixing.mixed(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r["copies"] <= 2 for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r["source_size"]] += r["copies"] * r["size"]
        target[r["source_size"]] = r["target"]
    longest = max(r["size"] for r in rows)
    assert all(abs(taken[s] - target[s]) <= longest for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(target))
    assert mixing.mixed(empty).count() == 0


def test_each_row_has_its_own_copies(spark):
    rnd = random.Random(6)
    texts = [prose(rnd, 20) for _ in range(4)]
    rows = [(5, texts[0], "s"), (5, texts[0], "s"), (5, texts[1], "s"), (None, texts[2], "s"), (None, texts[3], None)]
    got = mixing.repeated(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1,), share=2.0).collect()
    assert Counter(map(tuple, got)) == Counter(rows * 2)


def test_whole_private_keys_are_masked(spark):
    # Made-up keys.
    begin, end, body = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "MIIEabc+/" * 7
    info = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"
    keys = [
        f"{begin}\\n{body}\\n{body}==\\n{end}", f"{begin}\n{info}{body}\n{end}", f"{begin}\n> {body}\n> {body}\n{end}",
        f"{begin}\\n{body}\\n{body}", f"{begin}\n{info}{body}\n{body}", f"{begin}\n{body}\n{end}",
    ]
    rows = [(i, f'so "{key}", and {key}.') for i, key in enumerate(keys)]
    got = {r["doc_id"]: r["text"] for r in secrets.redacted(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: 'so "[SECRET]", and [SECRET].' for i in range(len(keys))}


def test_secrets_are_scanned_once_and_masked(spark, empty):
    # Made-up credentials.
    key = "AKIA" + "Q" * 16
    rows = [("a", f'é token: "abc123" {key}'), ("b", f'é token: "abc123" {key}'), ("c", "secret=short"), ("d", None)]
    versions = spark.createDataFrame(rows, "path string, text string")
    ledger = secrets.scanned(versions).cache()
    assert ledger.count() == 3 * len(secrets.RULES) and secrets.scanned(versions, ledger).count() == 0
    got = {r["path"]: [tuple(s) for s in r["spans"]] for r in secrets.findings(versions, ledger).collect()}
    assert got == {"a": [(2, 0, 16), (18, 1, 38)], "b": [(2, 0, 16), (18, 1, 38)], "c": [], "d": []}
    masked = {r["path"]: r["text"] for r in secrets.redacted(versions).collect()}
    assert masked == {"a": 'é [SECRET]" [SECRET]', "b": 'é [SECRET]" [SECRET]', "c": "secret=short", "d": None}
    assert secrets.redacted(empty).count() == 0


def test_fingerprints_of_equal_and_edited_texts(spark):
    base = "The cat of the house was in a garden and the dog with a bone is on the mat"
    rows = [(1, base), (2, base.upper()), (3, base + " by night"), (4, "alpha beta gamma"), (5, None)]
    got = {r["doc_id"]: r for r in fingerprints.fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1]["fingerprint"] == got[2]["fingerprint"] != got[3]["fingerprint"] and got[5]["chains"] == [] and len(got[4]["chains"]) == 1
    sets = spark.createDataFrame([(got[1]["chains"], got[3]["chains"])], "a array<long>, b array<long>")
    near = sets.select(fingerprints.likeness(F.col("a"), F.col("b"))).first()[0]
    assert near == len({*got[1]["chains"]} & {*got[3]["chains"]}) / len({*got[1]["chains"]} | {*got[3]["chains"]})


def test_texts_without_common_words_change_gradually(spark):
    rnd = random.Random(7)
    lists = [prose(rnd, 60), " ".join(f"слово{c}" for c in "абвгдежзиклмнопрстуфхцч"), "".join(chr(0x4E00 + rnd.randrange(2000)) for _ in range(60))]
    rows = [(i, t, t[: len(t) * 2 // 3] + " the cat of the house was in a garden") for i, t in enumerate(lists)]
    both = fingerprints.with_chains(fingerprints.with_chains(spark.createDataFrame(rows, "i int, a string, b string"), "a", "x"), "b", "y")
    assert all(0.4 < r[0] < 0.9 for r in both.select(fingerprints.likeness(F.col("x"), F.col("y"))).collect())


def test_similar_fingerprints_equal_all_pairs(spark):
    rnd = random.Random(3)
    sets = {}
    for i in range(0, 120, 4):
        base = rnd.sample(range(300), rnd.choice([1, 4, 5, 10, 40]))
        for k in range(4):
            sets[i + k] = tuple(sorted({*base[: max(1, len(base) - k)], *rnd.sample(range(300), k // 2)}))
    first = {s: i for i, s in reversed(sets.items())}
    prints = spark.createDataFrame([(i, list(s)) for i, s in sets.items()], "doc_id long, chains array<long>")
    for least in (0.5, 0.8):
        want = {frozenset((i, j)) for s, i in first.items() for t, j in first.items() if i < j and len({*s} & {*t}) >= least * len({*s} | {*t})}
        got = [frozenset(r) for r in fingerprints.similar_pairs(prints, least).collect()]
        assert want and len(got) == len(want) and set(got) == want


def test_texts_to_score_are_sent_compressed(spark):
    texts = ["the same words " * 50, "", None, "ü"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("doc_id", F.col("text").cast("binary").alias("text"))
    sent = language_model._packed(rows).orderBy("doc_id").toArrow()
    assert language_model._texts(sent) == [(t or "").encode() for t in texts]
    assert len(sent["text"][0].as_py()) < 100


def test_held_out_texts_of_the_same_kind_score_higher(spark, empty):
    rnd = random.Random(9)
    rows = [(i, prose(rnd, 60)) for i in range(40)] + [(100, "".join(rnd.choice("qxzjw ") for _ in range(400))), (101, None)]
    scores = language_model.scored(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 30).collect()
    bits = {r["doc_id"]: r["bits_per_byte"] for r in scores}
    assert len(bits) == 42 and max(bits[i] for i in range(30, 40)) < 2 < bits[100]
    assert language_model.scored(empty, F.col("doc_id") > 0).count() == 0


def test_licences_are_found_inside_texts(spark):
    notice = "Released under the MIT License."
    rows = [(1, f"some words here\n{notice} and more"), (2, "licensed to drive"), (3, None), (4, licences.TEMPLATES[2][1].upper())]
    got = {r["doc_id"]: [(m["licence"], m["first_word"]) for m in r["licences"]] for r in licences.licence_matches(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [("MIT", 3)], 2: [], 3: [], 4: [("MIT", 0)]}


def test_versions_and_variants_of_licences_are_told_apart(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation"
    either = "either version {} of the License, or (at your option) any later version."
    bsd = {name: text for name, text in licences.TEMPLATES if name.startswith("BSD") and len(text) > 99}
    notices = [
        ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
        ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
        ("CC-BY-SA-3.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
        ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."), ("CC-BY-NC-ND-2.5", "Licensed under CC BY-NC-ND 2.5."),
        ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        ("GPL-2.0", f"This program is free software; {gnu.format('')}; {either.format(2)}"),
        ("LGPL-2.1", f"This library is free software; {gnu.format('Lesser ')}; {either.format(2.1)}"),
        ("AGPL-3.0", f"This program is free software: {gnu.format('Affero ')}, {either.format(3)}"),
        ("BSD-3-Clause", bsd["BSD-3-Clause"].replace("the copyright holder", "Example Works")), ("BSD-2-Clause", bsd["BSD-2-Clause"]),
        *licences.TEMPLATES,
    ]
    rows = [(i, f"Some 3 words. {text} And 2 more.") for i, (_, text) in enumerate(notices)]
    got = {r["doc_id"]: [m["licence"] for m in r["licences"]] for r in licences.licence_matches(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: (got[i], notices[i]) for i in got if set(got[i]) != {notices[i][0]}} == {}


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>x</p>'</script></head><body><nav><a>Menu</a></nav><div class='cookie-notice'>Ok?</div>"
        "<article><header><h1>Head &amp; tail</h1></header><p>One <b>two</b>\n three<p>Four</p><div class='comments'><p>Nice!</p></div></article>"
        "<aside>Also</aside><form><p>Name</p></form><footer>&copy;</footer></body></html>"
    )
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/2", None), (3, None, "<div><p>Alone</p></div>"), (4, "http://a.example/3", "")]
    got = {r["page_id"]: r["text"] for r in webpages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Head & tail\nOne two three\nFour", 2: "", 3: "Alone", 4: ""}


def test_labels_around_the_article_do_not_hide_it(spark):
    pages = [
        "<html class='no-js menu'><body class='single has-sidebar comments-open'><div class='widget'><article class='post comments-open'>"
        "<header class='entry-header'><h1>Head</h1></header><p>One</p><ol class='comments'><article class='comment'>Nice!</article></ol></article></div>"
        "<div class='sidebar'>Also</div></body></html>",
        "<body class='social'><form id='page'><main><div class='entry-header'><h1>Head</h1></div><p>One</p></main></form></body>",
        "<body class='has-sidebar banner'><div class='page with-sidebar'><h1>Head</h1><p>One</p></div><div class='sidebar'>Also</div></body>",
    ]
    rows = [(i, f"http://{i}.example/", page) for i, page in enumerate(pages)]
    got = {r["page_id"]: r["text"] for r in webpages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == dict.fromkeys(range(3), "Head\nOne")


def test_text_that_all_pages_of_a_host_share_is_left_out(spark):
    page = "<body><div>Always fresh</div><div>{}</div><p>{}</p><div>All rights reserved</div></body>"
    rows = [(i, "http://a.example/", page.format(f"Head {i}", f"Text {i}")) for i in range(6)] + [(6, "http://b.example/", page.format("Head", "Text"))]
    got = {r["page_id"]: r["text"] for r in webpages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Head {i}\nText {i}" for i in range(6)} | {6: "Always fresh\nHead\nText\nAll rights reserved"}


def extracted(spark, pages: list[str], host: str = "http://a.example/") -> list[str]:
    rows = spark.createDataFrame([(i, host, page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    return [r["text"] for r in webpages.main_texts(rows).orderBy("page_id").collect()]


def test_headings_that_recur_in_articles_stay(spark):
    page = "<body><div>Our kitchen</div><article><h2>Ingredients</h2><p>Egg {0}</p><h2>Method</h2><p>Stir {0}</p></article></body>"
    assert extracted(spark, [page.format(i) for i in range(6)]) == [f"Ingredients\nEgg {i}\nMethod\nStir {i}" for i in range(6)]


def test_versions_of_one_page_keep_what_they_share(spark):
    shared = "".join(f"<p>Part {k}</p>" for k in range(4))
    pages = [f"<body>{shared}<p>End {i}</p></body>" for i in range(4)]
    assert extracted(spark, pages) == [f"Part 0\nPart 1\nPart 2\nPart 3\nEnd {i}" for i in range(4)]
    # Pages that are unlike the versions show what is template.
    others = [f"<body><p>Slogan</p><p>One {i}</p><p>Two {i}</p></body>" for i in range(3)]
    slogan = [page.replace("<body>", "<body><p>Slogan</p>") for page in pages]
    assert extracted(spark, slogan + others) == [f"Part 0\nPart 1\nPart 2\nPart 3\nEnd {i}" for i in range(4)] + [f"One {i}\nTwo {i}" for i in range(3)]


@pytest.mark.parametrize(
    "inside, text",
    [
        ("<p>One</p><svg/><p>Two</p>", "One\nTwo"),
        ("<p>One</p><svg><p>Two</p>", "One\nTwo"),
        ("<p>One</p><svg><text>Axis</text></svg><p>Two</p>", "One\nTwo"),
        ("<p data-a=don't>One</p><p>It's</p>", "One\nIt's"),
        ("<p title='a > b'>One</p>", "One"),
        ("<p title=\"open>One</p><p>Two</p>", "One\nTwo"),
        ("<section class='related-work'>One</section><div class='share-prices'>Two</div><div id='comments-on-theory'>Three</div>", "One\nTwo\nThree"),
        ("<p>One</p><div class='related-posts'>Two</div><div class='ad'>Three</div><ul id='comments-list'><article>Nice!</article></ul>", "One"),
        ("<p data-role='menu'>One</p>", "One"),
        ("<p>One</p><script>var a = '<p>Two</p>'", "One"),
    ],
)
def test_markup_inside_an_article(inside, text):
    assert "\n".join(t for s, t in webpages.slots(f"<body><article>{inside}</article></body>") if s[0] != "!") == text


@pytest.mark.parametrize("part", ["<a ", "<!", "<svg>", "<div>", "<div></span>", "<p a='", '<p a="', "<script", "<b>x", "<!-- ", "<p class=", "< ", "&", "<div><svg></b>"])
def test_malformed_pages_take_time_in_proportion(part):
    def seconds(n: int) -> float:
        start = time.process_time()
        webpages.slots(part * n)
        return time.process_time() - start

    assert seconds(100_000) < 10 * max(seconds(25_000), 0.1)


def test_no_pages(spark):
    assert extracted(spark, ["", "<p></p>"]) == ["", ""]
    assert webpages.main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_a_host_with_many_layouts_is_aligned_in_shares(spark, monkeypatch):
    monkeypatch.setattr(webpages, "SHARE", 4)
    sizes, align = spark.sparkContext.accumulator(0), webpages._aligned

    def watched(streams):
        sizes.add(len(streams) > 20)
        return align(streams)

    monkeypatch.setattr(webpages, "_aligned", watched)
    rnd = random.Random(2)
    kinds = ["p", "h2", "ul", "figure", "table"]
    pages = [[(rnd.choice(kinds), f"t{i} {k}") for k in range(30)] for i in range(100)]
    rows = [(i, "http://a.example/", "<div>Same</div>" + "".join(f"<{k}>{t}</{k}>" for k, t in page)) for i, page in enumerate(pages)]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in webpages.main_texts(docs).collect()} == {i: "\n".join(t for _, t in page) for i, page in enumerate(pages)}
    assert sizes.value == 0


def test_wrappers_have_optional_and_repeated_slots():
    assert webpages.fold(["a", "b", "b", "b", "c", "d", "c", "d"]) == ["a", "b+", "c+", "d+"]
    assert webpages.align(["a", "b+", "c"], ["a", "x", "b", "c"]) == ["a", "x?", "b+", "c"]
