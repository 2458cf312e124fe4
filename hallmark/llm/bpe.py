"""Byte-pair encoding and decoding of whole corpora with a given vocabulary.

Two neighbouring bytes that stand together inside no token of the vocabulary can
never be merged, so the text can be cut between them: the pieces are encoded each
on its own and their tokens joined. White space stands in no token, which gives
the first cuts; rare letter pairs cut long words further. The same pieces come up
again and again, so a task keeps the tokens of those it has seen.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from operator import add

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from hallmark.llm.common import read_table

#: Words that a task keeps the tokens of, and the longest one kept, in bytes.
KEPT, LONGEST = 1 << 18, 64
#: Texts whose tokens are held at once, while a task hands them on.
AT_ONCE = 256
#: Characters from here on go through the library's own normaliser and splitter, whose Unicode tables may be older or newer.
PLAIN = 0x250


class PieceEncoder:
    """Encodes texts as the tokenizers library does with the same file, but piece by piece.

    It takes byte-level BPE files that split words by a pattern, drop white space
    and mark the ends of words. Strings of special tokens in a text become these
    tokens; none are added.
    """

    def __init__(self, definition: str) -> None:
        self.whole, parts = Tokenizer.from_str(definition), json.loads(definition)
        model, splitter = parts["model"], parts["pre_tokenizer"]["pretokenizers"][0]
        self.end = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not self.end or model["continuing_subword_prefix"] or splitter["behavior"] != "Removed":
            raise ValueError("the tokenizer must be a BPE model that marks the ends of words and drops white space")
        self.pattern = regex.compile(splitter["pattern"]["Regex"])
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        #: The models for pieces at the end of a word and for all others.
        self.last, self.inner = BPE(model["vocab"], merges, end_of_word_suffix=self.end), BPE(model["vocab"], merges)
        bare = [t.removesuffix(self.end) for t in model["vocab"]]
        self.joined = {t[i:i + 2] for t in bare for i in range(len(t) - 1)}
        self.special = {t.content: i for i, t in self.whole.get_added_tokens_decoder().items()}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        plain = "".join(map(chr, range(33, PLAIN)))
        self.lowers = self.whole.normalizer.normalize_str(plain).split() == plain.lower().split()
        spell = ByteLevel(add_prefix_space=False, use_regex=False)
        #: How the vocabulary writes the bytes of plain characters.
        self.spelling = {c: spell.pre_tokenize_str(chr(c))[0][0] for c in range(33, PLAIN)}
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _split(self, text: str) -> list[str]:
        """Normalised words of a text, as the vocabulary writes their bytes."""
        low = text.lower()
        if self.lowers and (text.isascii() or ord(max(text + low)) < PLAIN):
            if low.isalpha():
                return [low if low.isascii() else low.translate(self.spelling)]
            if low.isascii() and low.isprintable():
                return self.pattern.findall(low)
        return [word for word, _ in self.whole.pre_tokenizer.pre_tokenize_str(self.whole.normalizer.normalize_str(text))]

    def pieces(self, word: str) -> list[str]:
        """A word cut between all bytes that no token holds side by side."""
        pairs = list(map(add, word, word[1:]))
        if self.joined.issuperset(pairs):
            return [word]
        at = [i for i, pair in enumerate(pairs, 1) if pair not in self.joined]
        return [word[i:j] for i, j in zip([0, *at], [*at, len(word)], strict=True)]

    def _word(self, word: str) -> bytes:
        """Token ids of one normalised word: those of its pieces, one after the other."""
        *inner, last = self.pieces(word)
        ids = [t.id for piece in inner for t in self.inner.tokenize(piece)]
        return array("I", [*ids, *(t.id for t in self.last.tokenize(last))]).tobytes()

    def _run(self, raw: bytes) -> bytes:
        """Token ids of a run of bytes without white space."""
        text, out = raw.decode("utf-8", "replace"), []
        for part in self.at_special.split(text) if self.at_special and "<" in text else [text]:
            if part in self.special:
                out.append(array("I", [self.special[part]]).tobytes())
                continue
            for word in self._split(part) if part else ():
                if (ids := self.parts.get(word)) is None:
                    _keep(self.parts, word, ids := self._word(word))
                out.append(ids)
        return b"".join(out)

    def encode(self, text: bytes | None) -> bytes:
        """Token ids of a whole text, as little-endian unsigned 32-bit integers."""
        out = []
        for word in (text or b"").split():
            if (ids := self.words.get(word)) is None:
                _keep(self.words, word, ids := self._run(word))
            out.append(ids)
        return b"".join(out)


def _keep(seen: dict, word: str | bytes, ids: bytes) -> None:
    """Remember a word's tokens; a full memory starts anew, so it stays small over any number of words."""
    if len(word) <= LONGEST:
        if len(seen) >= KEPT:
            seen.clear()
        seen[word] = ids


def token_table(definition: str) -> np.ndarray:
    """Tokens by id. A file without a decoder, which is what this module takes, decodes to these joined by spaces."""
    whole = Tokenizer.from_str(definition)
    if whole.decoder is not None:
        raise ValueError("the tokenizer has a decoder of its own")
    return np.array([whole.id_to_token(i) for i in range(whole.get_vocab_size(with_added_tokens=True))], object)


def read_definition(spark: SparkSession, path: str) -> str:
    """A tokenizer file of a few MB, read once by Spark so that it may lie in any store."""
    return spark.read.text(path, wholetext=True).first()[0]


def _encoded(batches: Iterator[pd.DataFrame], definition: str) -> Iterator[pd.DataFrame]:
    encoder = PieceEncoder(definition)
    for batch in batches:
        for i in range(0, len(batch), AT_ONCE):
            rows = batch.iloc[i:i + AT_ONCE]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "ids": [encoder.encode(t) for t in rows["text"]]})


def _decoded(batches: Iterator[pd.DataFrame], definition: str) -> Iterator[pd.DataFrame]:
    tokens = token_table(definition)
    for batch in batches:
        for i in range(0, len(batch), AT_ONCE):
            rows = batch.iloc[i:i + AT_ONCE]
            yield rows.assign(text=[" ".join(tokens[np.frombuffer(ids, "<u4")]) for ids in rows["ids"]])


def _by_id(df: DataFrame, column: str, kind: str, run: Callable, schema: str) -> DataFrame:
    """``run`` over (doc_id, column); ids travel as strings, since pandas would round long ones beside a NULL."""
    rows = df.select(F.col("doc_id").cast("string").alias("doc_id"), F.col(column).cast(kind).alias(column))
    return rows.mapInPandas(run, f"doc_id string, {schema}").withColumn("doc_id", F.col("doc_id").cast(df.schema["doc_id"].dataType))


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """Token ids of every whole text: one row (doc_id, ids) for each row of ``docs`` (doc_id, text).

    ``ids`` holds little-endian unsigned 32-bit integers; NULL, empty and blank texts have none.
    """
    return _by_id(docs, "text", "binary", lambda batches: _encoded(batches, definition), "ids binary")


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """The rows of ``encode`` with a column ``text``: their tokens, joined as the library joins them."""
    return _by_id(encoded, "ids", "binary", lambda batches: _decoded(batches, definition), "ids binary, text string")


def round_trip(docs: DataFrame, definition: str) -> DataFrame:
    """``decode`` of ``encode``, in one pass over the texts."""
    return _by_id(docs, "text", "binary", lambda batches: _decoded(_encoded(batches, definition), definition), "ids binary, text string")


def document_tokens(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Number of tokens of every document and digests of its ids and of their decoded text.

    ``path`` is the tokenizer file; by default it is word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    definition = read_definition(spark, path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = round_trip(read_table(spark, root, "documents"), definition)
    return rows.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
