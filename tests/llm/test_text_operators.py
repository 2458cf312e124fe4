"""Text operators against brute force, round trips and planted cases; all rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import textwrap
import time
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hallmark.llm import (chunk_dedup, decontaminate, html_extract, license_scan, mixing, ngram_join,
                          suffix_dedup, toxicity, vector_search)

SCHEMA = "doc_id long, text string, source string, n long, bucket string, node string, t string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def table(spark, texts: list, first: int = 0):
    """Documents with further columns whose names an operator may use itself."""
    return spark.createDataFrame([(i, t, None if i % 7 == 3 else f"s{i % 3}", 1, "x", "y", "z") for i, t in enumerate(texts, first)], SCHEMA)


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(5)
    base, shared = [prose(rng, rng.randint(30, 200)) for _ in range(30)], prose(rng, 120)
    near = [" ".join([*b.split()[:-2], "altered"]) for b in base[:12]]
    return [*base, *near, *base[:3], base[20] + " " + shared, shared + "\n" + base[21], shared, None, "", " \n ", "one", "one two", "One  TWO", "é" * 500, "ab" * 600]


def test_ngram_groups_equal_brute_force(spark, texts):
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations([i for i in sets if sets[i]], 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = ngram_join.ngram_groups(table(spark, texts), size=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_repeated_strings_equal_brute_force(spark, texts):
    data, n = [(t or "").encode() for t in texts], 400
    count = Counter(d[i:i + n] for d in data for i in range(len(d) - n + 1))
    expected = {}
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - n + 1):
            if count[d[k:k + n]] > 1:
                gone[k:k + n] = True
        expected[i] = (len(d), int(gone.sum()), hashlib.sha256(bytes(b for b, g in zip(d, gone, strict=True) if not g)).hexdigest())
    found = suffix_dedup.without_repeated_strings(table(spark, texts), n).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, hashlib.sha256(r.kept).hexdigest()) for r in found} == expected


def test_suffix_order_finds_all_repeats_in_small_alphabets():
    rng = random.Random(1)
    for _ in range(20):
        parts = ["".join(rng.choices("ab", k=rng.randint(0, 60))).encode() for _ in range(10)]
        count = Counter(p[i:i + 10] for p in parts for i in range(len(p) - 9))
        assert [x.tolist() for x in suffix_dedup.repeated_starts(parts, 10)] == [
            [i for i in range(len(p) - 9) if count[p[i:i + 10]] > 1] for p in parts]


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(0, 40, 8) * (1 + i % 5)).astype(int).tolist()) for i in range(300)]
    rows += [(300, rows[0][1]), (301, rows[0][1]), (302, None), (303, [0] * 8)]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, v array<long>"), F.col("vec_id") % 50 == 0, 5).collect()
    valid = [(i, np.array(v)) for i, v in rows if v]
    expected = {(q, k + 1, i, -s) for q, x in valid if q % 50 == 0
                for k, (s, i) in enumerate(sorted((-int(x @ v), i) for i, v in valid if i != q)[:5])}
    assert {tuple(r) for r in found} == expected


def test_mix_meets_its_targets_and_repeats(spark):
    rng = random.Random(3)
    docs = table(spark, [*(prose(rng, rng.randint(1, 60)) for _ in range(900)), None, ""])
    found = mixing.copies(docs).toPandas()
    again = mixing.copies(docs.repartition(5)).toPandas()
    assert sorted(zip(found.doc_id, found.copies, strict=True)) == sorted(zip(again.doc_id, again.copies, strict=True))
    assert len(found) == 902 and found["copies"].max() <= 2
    taken = (found["copies"] * found["size"]).groupby(found["source"], dropna=False).sum()
    target = found.groupby("source", dropna=False)["target"].first()
    assert (taken - target).abs().max() <= 60
    assert abs(target.sum() - 1.5 * found["size"].sum()) < 1e-3
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == found["copies"].sum()


def test_benchmark_passages_are_found_with_replaced_words(spark):
    rng = random.Random(6)
    items = [prose(rng, 40) for _ in range(5)]
    words = items[2].split()
    words[20] = "other"
    docs = table(spark, [prose(rng, 80), f"{prose(rng, 50)} {items[0]} {prose(rng, 9)}", " ".join(words), None, "", items[4][:30]])
    bench = spark.createDataFrame([*enumerate(items), (9, None), (None, "x")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.leaks(docs, bench).collect()} == {(1, 0), (2, 2)}
    assert {r.doc_id for r in decontaminate.without_leaks(docs, bench).collect()} == {0, 3, 4, 5}


def test_chunks_find_shifted_passages(spark):
    rng = random.Random(7)
    passage = prose(rng, 80)
    docs = table(spark, [f"{prose(rng, 40)} {passage}", prose(rng, 100), f"x {prose(rng, 33)} {passage} {prose(rng, 20)}", None, ""])
    spans = chunk_dedup.repeated_passages(docs).collect()
    assert [(r.doc_id, r.kept_doc_id) for r in spans] == [(2, 0)] and spans[0].n_bytes > 0.6 * len(passage)
    left = {r.doc_id: r.text for r in chunk_dedup.without_repeats(docs).collect()}
    assert left[3] is None and left[4] == "" and passage in left[0] and passage not in left[2]


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(11)
    shared, least = [prose(rng, n) for n in (24, 25, 26, 28, 30, 40, 51, 60)], 120
    texts = [" ".join(f"{prose(rng, rng.randint(5, 30))} {s}é" for s in rng.sample(shared, 3)) + prose(rng, 9) for _ in range(40)]
    texts += [texts[3], "ab" * 400, f"{shared[6]} {shared[6]}", shared[7][:119], f"{shared[7]}è"]
    data, first, expected = [t.encode() for t in texts], {}, {}
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 2, bool)
        for k in range(len(d) - least + 1):
            kept, at = first.setdefault(d[k:k + least], (i, k))
            if kept < i or k >= at + least:
                gone[k + 1:k + 1 + least] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        expected |= {(i, a): b - a for a, b in zip(edges[::2], edges[1::2], strict=True)}
    assert {(r.doc_id, r.start): r.n_bytes for r in chunk_dedup.repeated_passages(table(spark, texts), least).collect()} == expected
    left = {r.doc_id: r.text for r in chunk_dedup.without_repeats(table(spark, texts), least).collect()}
    assert left[44] == "è" and left[43] == texts[43]


def test_windows_are_compared_in_runs(spark, monkeypatch):
    """A long repeat inside differing chunks is one row, not one for each byte, and large groups of chunks give the same passages."""
    pieces = spark.createDataFrame([(i, i, 0, 1, bytearray(f"{i}{'ab' * 400}{i}", "ascii")) for i in range(3)],
                                   "doc_id long, source long, start int, name long, data binary")
    runs = chunk_dedup._repeated_windows(pieces, 120, 2406).collect()
    assert sorted(tuple(r) for r in runs) == [(0, 121, 801, 0), (1, 1, 801, 0), (2, 1, 801, 0)]
    rng = random.Random(5)
    shared = prose(rng, 40)
    docs = table(spark, [f"{prose(rng, 9)} {shared[k:]} {prose(rng, 9)}" for k in range(12)] + ["ab" * 400, f"c{'ab' * 300}"])
    found = chunk_dedup.repeated_passages(docs).collect()
    monkeypatch.setattr(chunk_dedup, "GROUP_BYTES", 300)
    assert len(found) == 13 and sorted(found) == sorted(chunk_dedup.repeated_passages(docs).collect())


def test_toxicity_learns_terms_and_misspellings(spark):
    rng = random.Random(8)  # invented insults
    texts = [prose(rng, 60) + (f" you {rng.choice(['zornkopf', 'quatschmaul'])} {prose(rng, 9)}" if i % 3 == 0 else "") for i in range(240)]
    docs, labels = table(spark, texts), spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)], "doc_id long, toxic int")
    new = table(spark, [f"{prose(rng, 30)} you zornkpof {prose(rng, 5)}", prose(rng, 40), None, ""], first=1000)
    found = {r.doc_id: r for r in toxicity.toxicity(new, docs, labels).collect()}
    assert [found[i].predicted for i in range(1000, 1004)] == [1, 0, 0, 0]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_rows_are_dropped_by_their_text_not_their_id(spark):
    rng = random.Random(12)  # invented insults
    texts = [prose(rng, 60) + (f" you zornkopf {prose(rng, 9)}" if i % 3 == 0 else "") for i in range(240)]
    docs, labels = table(spark, texts), spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)], "doc_id long, toxic int")
    bad, good, passage = f"{prose(rng, 30)} you zornkopf {prose(rng, 5)}", prose(rng, 40), prose(rng, 40)
    new = spark.createDataFrame([(None, bad), (7, bad), (7, good), (None, good), (8, None)], "doc_id long, text string")
    assert {tuple(r) for r in toxicity.without_toxic(new, docs, labels).collect()} == {(7, good), (None, good), (8, None)}
    new = spark.createDataFrame([(None, passage), (7, passage), (7, good), (None, good), (8, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert {tuple(r) for r in decontaminate.without_leaks(new, bench).collect()} == {(7, good), (None, good), (8, None)}


def test_main_text_leaves_the_rest_of_a_page(spark):
    page = ("<html><head><title>No</title><script>if (a < b) {}</script></head><body><nav><a href='/a'>Home</a></nav>"
            "<div class='cookie'>We use cookies.</div><article><h1>Title here</h1><p>First &amp; <b>bold</b>\n words of the text, which go on.</p>"
            "<p>Second paragraph of the text, with more words.</p></article><footer>&copy; 2024 Someone</footer></body></html>")
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", "<p")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_extract.extract(pages).collect()}
    assert found[1] == "Title here First & bold words of the text, which go on. Second paragraph of the text, with more words."
    assert found[2] == found[3] == ""


def test_a_head_ends_without_its_end_tag():
    title, article = "<html><head><meta charset=utf-8><title>No</title>", "<article><p>Words of the text.</p></article>"
    for page in (f"{title}<body>{article}", f"{title}{article}", f"{title}<template><p>Not shown</p></template><link href=x>{article}", f"{title}</head><body>{article}"):
        assert [text for text, _, _ in html_extract.blocks(page)] == ["Words of the text."]
    assert [text for text, _, _ in html_extract.blocks(f"{title}\nBare words.<p>More words.")] == ["Bare words.", "More words."]


def test_wrapped_licence_texts_are_found(spark):
    """Texts wrapped at 80 columns, in a corpus that holds little else."""
    known = {"mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
                    "files (the \"Software\"), to deal in the Software without restriction.",
             "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
                    "conditions are met:",
             "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                    "provided that the above copyright notice appears in all copies."}
    rng, names = random.Random(8), [*known] * 10
    texts = [f"{prose(rng, 40)}\n\n{textwrap.fill(known[name], 80)}\n\n{prose(rng, 30)}" for name in names]
    found = license_scan.licences(table(spark, [*texts, *(textwrap.fill(prose(rng, 60), 80) for _ in range(15))])).collect()
    assert sorted((r.doc_id, r.family) for r in found) == list(enumerate(names))


def test_licence_families(spark):
    rng = random.Random(9)
    docs = table(spark, [f"{prose(rng, 30)}\nReleased under the MIT License.", f"All rights reserved.\n{prose(rng, 20)}",
                         "She got her driving license last year.", None, "", *(prose(rng, 25) for _ in range(40))])
    assert {(r.doc_id, r.paragraph, r.family) for r in license_scan.licences(docs).collect() if r.family != "unknown"} == {
        (0, 1, "mit"), (1, 0, "proprietary")}


def test_quote_marks_count_only_where_a_value_starts():
    for tag in ("<p title=it's>", '<p><img alt="5" tall">', "<p a='x>y' b=\"u>'v\">", '<p data-x="1"" \' c>'):
        assert [t for t, _, _ in html_extract.blocks(f"{tag}Don't lose this.</p><p>Nor 'this'.</p>")] == ["Don't lose this.", "Nor 'this'."]
    assert len(html_extract.blocks("<p " + 'a="' * 30000)) == 1  # an unfinished tag is read as text


CLASHING = "doc_id long, text string, source string, _id long, _of string, _key string, row string, gone string, id string, spans string"


def clashing(spark, rows: list):
    """Documents whose further columns have the names that an operator might give its own."""
    return spark.createDataFrame([(i, t, "s", 1, "a", "b", "c", "d", "e", "f") for i, t in rows], CLASHING)


def test_different_texts_under_one_id_are_all_kept(spark):
    rng = random.Random(11)
    a, b, c = (prose(rng, 90) for _ in range(3))
    docs = clashing(spark, [(1, a), (1, b), (2, a), (3, a + " more"), (4, c), (None, c), (None, b), (None, None), (5, ""), (6, "")])
    kept = ngram_join.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(repr, (tuple(r)[:2] for r in kept.collect()))) == sorted(map(repr, [(1, a), (1, b), (4, c), (None, None), (5, ""), (6, "")]))
    cut = {(r.doc_id, r.text) for r in chunk_dedup.without_repeats(docs).collect()}
    assert {(1, a), (1, b), (4, c)} <= cut and (2, a) not in cut
