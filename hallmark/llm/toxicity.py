"""Toxicity scores from a learned lexicon, misspellings included, weighed by context.

The lexicon holds the words and word stems that labelled toxic documents have and
clean ones lack. Its trie and the Levenshtein automaton of one edit are run as one
machine over each word of a text, so a misspelled term is found without comparing
it with every entry. A hit in quotes or beside a reporting verb counts less, one
beside an address in the second person more. A logistic model turns the hits of a
document into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallmark.llm.common import read_table, stored

#: Labelled documents that the model is fitted on, at most (about).
TRAINING_ROWS = 8000
#: Entries of the lexicon, at most; words and stems of so many letters can be entries.
ENTRIES, STEMS = 200, (4, 5, 6)
#: Letters that an entry needs for a misspelling of it to count, as a word and as a stem.
FUZZY_WORD, FUZZY_STEM = 5, 7
QUOTES = "\"“”„«»‹›"
REPORTING = frozenset("said says called calls word words term terms quote quotes quoted wrote writes insult insults slur slurs".split())
ADDRESS = frozenset("you your you're youre u ur du dein ihr tu ton vous votre tú usted vosotros".split())
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def words_of(text: str | None) -> list[str]:
    """Words in lower case, still with the marks around them."""
    return (text or "").lower().split()


class TermMachine:
    """The lexicon's trie intersected with the automaton of one edit, made deterministic as words need it.

    Entries end in ``*`` where they are stems. An edit is a letter put in, left out,
    replaced, or swapped with the next.
    """

    def __init__(self, entries: dict[str, float], plain: frozenset[str] = frozenset()):
        self.entries, self.plain, self.known = entries, plain, {}
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[list[str]] = [[]]
        for entry in sorted(entries):
            node = 0
            for letter in entry.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append([])
                node = self.children[node][letter]
            self.ends[node].append(entry)
        self.start = self._closed({(0, 0, "")})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}

    def _closed(self, places: set) -> frozenset:
        """Add what is reached by leaving a letter of the lexicon out."""
        return frozenset(places | {(child, 1, "") for node, edits, due in places if not edits and not due and node >= 0
                                   for child in self.children[node].values()})

    def _step(self, state: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits, due in state:
            if node < 0:
                after.add((node, edits, ""))
            elif due:
                if letter == due:
                    after.add((node, edits, ""))
            else:
                if letter in self.children[node]:
                    after.add((self.children[node][letter], edits, ""))
                if not edits:
                    after.add((node, 1, ""))
                    for other, child in self.children[node].items():
                        after.add((child, 1, ""))
                        if letter in self.children[child] and other != letter:
                            after.add((self.children[child][letter], 1, other))
        for node, edits, due in tuple(after):  # a stem that is complete stays so
            if node >= 0 and not due and any(self._allowed(e, edits) for e in self.ends[node] if e[-1] == "*"):
                after.add((-node, edits, ""))
        return self._closed(after)

    @staticmethod
    def _allowed(entry: str, edits: int) -> bool:
        return not edits or len(entry) >= (FUZZY_STEM + 1 if entry[-1] == "*" else FUZZY_WORD)

    def find(self, word: str) -> tuple[float, bool]:
        """Weight of the best entry that ``word`` matches, 0 for none, and whether it is misspelled."""
        found = self.known.get(word)
        if found is None:
            state, core = self.start, _EDGES.sub("", word)
            for letter in core:
                key = (state, letter)
                state = self.steps.get(key)
                if state is None:
                    state = self.steps[key] = self._step(*key)
                if not state:
                    break
            best = max(((-edits, self.entries[e]) for node, edits, due in state if not due for e in self.ends[abs(node)]
                        if self._allowed(e, edits) and (node >= 0 or e[-1] == "*")), default=None) if core else None
            found = (0.0, False) if best is None or best[0] and core in self.plain else (best[1], best[0] < 0)
            if len(self.known) > 500_000:
                self.known.clear()
                self.steps.clear()
            self.known[word] = found
        return found


def _in_context(words: list[str], at: int) -> float:
    """How much a hit counts: less as a quotation, more as an address."""
    near, close = words[max(at - 6, 0):at + 7], words[max(at - 3, 0):at + 4]
    opened = any(w[0] in QUOTES or w[0] == "'" for w in words[max(at - 6, 0):at + 1])
    closed = any(w.rstrip(".,;:!?")[-1:] in (*QUOTES, "'") for w in words[at:at + 7])
    weight = 0.3 if opened and closed else 0.5 if not REPORTING.isdisjoint(_EDGES.sub("", w) for w in near) else 1.0
    return weight * (1.25 if not ADDRESS.isdisjoint(close) else 1)


def features(text: str | None, machine: TermMachine) -> tuple[float, float, float]:
    """Weighed hits of a whole text: the strongest, the log of their sum, and their share of the words."""
    words = words_of(text)
    terms = {w: v for w in set(words) if (v := machine.find(w))[0]}
    if not terms:
        return 0.0, 0.0, 0.0
    hits = [terms[w][0] * (0.8 if terms[w][1] else 1) * _in_context(words, k) for k, w in enumerate(words) if w in terms]
    return max(hits), float(np.log1p(sum(hits))), float(np.sqrt(sum(hits) / len(words)))


def _counted(rows: DataFrame) -> pd.DataFrame:
    """Documents of each label that hold a word or stem, for those found in three toxic ones."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                own = {_EDGES.sub("", w) for w in set(words_of(text))}
                held[toxic].update({w for w in own if len(w) > 3} | {w[:n] + "*" for w in own for n in STEMS if len(w) > n})
            every = list(held[1].keys() | held[0].keys())
            yield pd.DataFrame({"entry": every, "bad": [held[1][e] for e in every], "good": [held[0][e] for e in every]})
    return (rows.mapInPandas(count, "entry string, bad long, good long").groupBy("entry").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")).where("bad >= 3 and bad > 2 * good")
        .orderBy(F.desc(F.col("bad") / (F.col("good") + 1)), "entry").limit(20 * ENTRIES).toPandas())


def fit(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], frozenset[str], np.ndarray]:
    """Lexicon, clean words close to it, and weights of the logistic model.

    ``labels`` has (doc_id, toxic). About ``TRAINING_ROWS`` of its rows are used,
    drawn by a hash of the id. Two thirds give the lexicon, the rest the weights.
    Without toxic or clean rows every text scores 0.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    share = min(1.0, TRAINING_ROWS / max(known.count(), 1))
    place = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(1)), F.lit(1 << 20)) / float(1 << 20)
    rows = stored(docs.select("doc_id", "text").join(known.where(place < share), "doc_id")
                  .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(3))), "labelled-texts")
    size = dict(rows.groupBy("toxic").count().collect())
    if len(size) < 2:
        return {}, frozenset(), np.array([-20.0, 0, 0, 0])
    counts = _counted(rows.where("part < 2").select("text", "toxic"))
    bad, good = counts["bad"] / size[1], counts["good"] / size[0]
    counts["weight"] = np.log((bad + 0.5 / size[1]) / (good + 0.5 / size[0]))
    counts["gain"] = counts["weight"] * counts["bad"]
    entries: dict[str, float] = {}
    for row in counts[counts["weight"] > 2].sort_values(["gain", "entry"], ascending=[False, True]).itertuples():
        core = row.entry.rstrip("*")
        if len(entries) < ENTRIES and not any(core[:n] + "*" in entries for n in (*STEMS, len(core))) and core not in entries:
            entries[row.entry] = row.weight

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine = TermMachine(entries)
        for batch in batches:
            words = {w for text in batch["text"] for w in words_of(text)}
            yield pd.DataFrame({"word": sorted({_EDGES.sub("", w) for w in words if machine.find(w)[1]})}, dtype=object)

    plain = frozenset(r[0] for r in rows.where("toxic = 0").mapInPandas(near, "word string").groupBy("word").count()
                      .orderBy(F.desc("count"), "word").limit(50 * ENTRIES).collect())
    held = rows.where("part = 2").select("doc_id", "text", "toxic").mapInPandas(
        _measure(entries, plain, ["toxic"]), "toxic int, a double, b double, c double").toPandas()
    x, y, w = np.column_stack([np.ones(len(held)), held[["a", "b", "c"]]]), held["toxic"].to_numpy(float), np.zeros(4)
    for _ in range(30):  # Newton steps, with a small penalty on the weights
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.05 * np.eye(4), x.T @ (y - p) - 0.05 * w)
    return entries, plain, w


def _measure(entries: dict[str, float], plain: frozenset[str], keep: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine = TermMachine(entries, plain)
        for batch in batches:
            found = np.array([features(t, machine) for t in batch["text"]], float).reshape(-1, 3)
            yield batch[keep].assign(a=found[:, 0], b=found[:, 1], c=found[:, 2])
    return run


def toxicity(docs: DataFrame, training: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text of ``docs``: (doc_id, score, predicted).

    ``training`` (doc_id, text) and ``labels`` (doc_id, toxic) fit the model;
    nothing but the text enters a score. A score is a probability from 0 to 1, and
    ``predicted`` is 1 from 0.5 on. NULL and empty texts have no hits and get the
    score of such texts. There is one row for each row of ``docs``.
    """
    entries, plain, w = fit(training, labels)
    log_odds = float(w[0]) + sum(F.col(c) * float(v) for c, v in zip("abc", w[1:], strict=True))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        _measure(entries, plain, ["doc_id"]), "doc_id long, a double, b double, c double")
        .select("doc_id", (1 / (1 + F.exp(-log_odds))).alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def _held_out(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def without_toxic(docs: DataFrame, training: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is scored as toxic, whatever their doc_id."""
    entries, plain, w = fit(training, labels)
    measure = _measure(entries, plain, [])

    @F.pandas_udf("double")
    def log_odds(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for found in measure(text.to_frame("text") for text in texts):
            yield w[0] + found[["a", "b", "c"]] @ w[1:]

    return docs.where(log_odds("text") < 0)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from training, to measure the scores."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    return toxicity(docs, docs, labels.where(~_held_out())).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score", "predicted")
