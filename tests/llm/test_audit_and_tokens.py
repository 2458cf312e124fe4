"""Filter audit and byte-pair encoding against plain restatements; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from hallmark.llm import bpe, filter_audit

DOCS = "doc_id long, text string, lang string, word string, part string, ids string"


def plain_audit(docs: list, labels: dict) -> dict:
    """Apply the five filters one after the other, in every order, to lists of documents."""
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    rows = []
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": i is not None and first[text] < i}
        rows.append((lang or "", {f for f, bad in fails.items() if bad}, *labels.get(i, (0, 0))))
    out = {}
    for part in {r[0] for r in rows}:
        total = Counter()
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                total[f] += len(gone)
                failing = [r for r in rows if r[0] == part and f in r[1]]
                out[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(
                    len(r[1]) == 1 for r in failing), sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone)]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(total[order[step - 1]])
    return out


def test_filter_audit_equals_filters_applied_in_turn(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
    docs = []
    for i in range(120):
        text = " ".join(rng.choices(words if rng.random() < 0.7 else words[:40], k=rng.choice([20, 199, 200, 300])))
        text = text.upper() if rng.random() < 0.2 else text
        docs.append((i, text + rng.choice(["", "", " #", " a|b"]), rng.choice(["en", "de", None, ""])))
    docs += [(200 + i, docs[i % 9][1], "en") for i in range(40)] + [(7, docs[7][1], "en"), (5, docs[60][1], "fr")]
    docs += [(300, None, "en"), (301, "", "xx"), (302, " \n", None), (None, docs[0][1], "en"), (None, "alone", "en")]
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, 310, 2)}
    table = spark.createDataFrame([(*d, "x", "y", "z") for d in docs], DOCS)
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(None, 1, 1), (1, None, None)],
                                  "doc_id long, quality int, toxic int")
    found = {tuple(r[:3]): list(r[3:]) for r in filter_audit.audit(table, marks).collect()}
    assert found == plain_audit(docs, labels)
    assert filter_audit.audit(table.limit(0), marks).count() == 0


def test_bit_counts_equal_plain_counts():
    words = np.random.default_rng(1).integers(0, 1 << 32, 1001, dtype=np.uint32)
    for n in (0, 1, 2, 3, 10, 1001):
        assert filter_audit.bit_counts(words[:n]).tolist() == [int((words[:n] >> b & 1).sum()) for b in range(32)]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_encode_like_the_library(tokenizer_file):
    whole, encoder = Tokenizer.from_file(tokenizer_file), bpe.PieceEncoder(open(tokenizer_file, encoding="utf-8").read())
    rng = random.Random(4)
    chars = [*map(chr, [*range(1, 592), *range(768, 830), *range(913, 1024)]), *"’​　가가中\U0001f600 İ",
             "<|endoftext|>", "<|startoftext|>", "'s", "'RE", "qx", "zqj", " ", "\n"]
    texts = ["".join(rng.choices(chars, k=rng.randint(0, 14))) for _ in range(4000)]
    texts += ["x" * 3000, "qzxj" * 900, "".join(rng.choices("abcdeqxz", k=5000)), "Some words, in a line."]
    for text in texts:
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)
    assert len(encoder.pieces("qzxjqzxj")) > 1


def test_tokens_of_odd_documents(spark, tokenizer_file):
    whole = Tokenizer.from_file(tokenizer_file)
    texts = [None, "", " \t", "One two", "One two", "é" * 900, "a<|endoftext|>b", "word " * 5000]
    table = spark.createDataFrame([(i if i else None, t, "en", "x", "y", "z") for i, t in enumerate(texts)], DOCS)
    definition = bpe.read_definition(spark, tokenizer_file)
    found = sorted(bpe.decode(bpe.encode(table, definition), definition).collect(), key=lambda r: r.doc_id or 0)
    for row, text in zip(found, texts, strict=True):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.text == whole.decode(ids, skip_special_tokens=False)
    assert sorted(bpe.round_trip(table, definition).collect(), key=lambda r: r.doc_id or 0) == found
    assert bpe.encode(table.limit(0), definition).count() == 0
