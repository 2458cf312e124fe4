"""Main text of web pages: a linear-chain conditional random field over leaf blocks.

A page is read as a sequence of text blocks, each with the tags and class names
above it. Features of the tags and of the text say whether a block belongs to the
article; the chain weighs how likely neighbours are to agree. The weights are
fitted on labelled pages, and Viterbi's algorithm finds the best labels of a page.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from hallmark.llm.common import read_table
from hallmark.llm.html_pages import labelled_pages

#: Quote marks hide a ">" only where a value starts, right after "="; others are part of a name or value.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(?:!|\?)[^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PARTS = re.compile(r"[a-z]+")
#: Tags inside a line of text; every other tag ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Content that is never text of the page.
UNREAD = frozenset("script style head title noscript template iframe svg canvas object select textarea button".split())
RAW = ("script", "style", "title", "textarea", "iframe", "noscript")
#: Opening tags that leave an open head open; any other one ends it, and so does text.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: An opening tag of the first group ends an open paragraph.
ENDS_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


def blocks(page: str) -> list[tuple[str, frozenset[str], float]]:
    """Text, tags and class words above it, and share of linked text of every leaf block, in page order."""
    out, stack, text, linked, at, size = [], [], [], 0, 0, len(page)

    def close() -> None:
        nonlocal linked
        joined = " ".join(entities.unescape("".join(text)).split())
        if joined:
            above = frozenset(x for _, names in stack for x in names)
            out.append((joined, above, min(1.0, linked / len(joined))))
        text.clear()
        linked = 0

    while at < size:
        tag = _TAG.search(page, at)
        end = tag.start() if tag else size
        if stack and stack[-1][0] == "head" and page[at:end].strip():
            stack.pop()
        if end > at and not any(name in UNREAD for name, _ in stack):
            text.append(page[at:end])
            if any(name == "a" for name, _ in stack):
                linked += end - at
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in INLINE:
            close()
        if tag[1]:
            if any(name == x for x, _ in stack):
                while stack.pop()[0] != name:
                    pass
            continue
        if name not in IN_HEAD and stack and stack[-1][0] == "head":
            stack.pop()
        if name in VOID or tag[3].endswith("/") and name not in RAW:
            continue
        if name in RAW:  # up to its own end, whatever stands between
            ended = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = ended.end() if ended else size
            continue
        if name in ENDS_P and any(x == "p" for x, _ in stack):
            while stack.pop()[0] != "p":
                pass
        names = [f"<{name}>"]
        if tag[3]:
            names += ["." + w for m in _NAMES.finditer(tag[3]) for w in _PARTS.findall((m[1] or m[2] or m[3] or "").lower())]
        stack.append((name, names))
    close()
    return out


def block_features(found: list[tuple[str, frozenset[str], float]]) -> list[list[str]]:
    """Names of the features that each block of a page has."""
    out = []
    for text, above, linked in found:
        words = text.count(" ") + 1
        out.append(["bias", *above, f"words {min(int(np.log2(words)), 7)}", f"linked {int(linked * 3.99)}",
                    "sentence" if text[-1] in ".!?…\"”" else "no sentence", *(["rights"] if "©" in text or "all rights" in text.lower() else [])])
    return out


def _sums(node: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginal probabilities of labels and of neighbouring pairs, by the forward and backward sums."""
    n = len(node)
    ahead, back = np.zeros((n, 2)), np.zeros((n, 2))
    ahead[0] = node[0]
    for t in range(1, n):
        ahead[t] = node[t] + np.logaddexp(ahead[t - 1, 0] + edge[0], ahead[t - 1, 1] + edge[1])
    for t in range(n - 2, -1, -1):
        onward = edge + node[t + 1] + back[t + 1]
        back[t] = np.logaddexp(onward[:, 0], onward[:, 1])
    total = np.logaddexp(*ahead[-1])
    pairs = np.exp(ahead[:-1, :, None] + edge + (node[1:] + back[1:])[:, None, :] - total)
    return np.exp(ahead + back - total), pairs.sum(0)


@lru_cache(maxsize=1)
def trained(rounds: int = 12, rate: float = 0.3) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Weights of features and of neighbouring labels, fitted on the labelled pages by gradient steps."""
    pages = []
    for page in labelled_pages():
        found = blocks(page)
        keep = np.array([".labelmain" in above for _, above, _ in found], int)
        pages.append((block_features([(t, above - {".labelmain"}, x) for t, above, x in found]), keep))
    weights: dict[str, np.ndarray] = {}
    edge, step = np.zeros((2, 2)), rate
    for _ in range(rounds):
        for names, labels in pages:
            node = np.array([sum(weights.setdefault(f, np.zeros(2)) for f in row) for row in names])
            single, pairs = _sums(node, edge)
            wrong = np.eye(2)[labels] - single
            for row, change in zip(names, wrong, strict=True):
                for f in row:
                    weights[f] += step * change
            np.add.at(pairs_seen := np.zeros((2, 2)), (labels[:-1], labels[1:]), 1)
            edge += step * 0.2 * (pairs_seen - pairs)
        step *= 0.8
    return weights, edge


def main_text(page: str | None, model: tuple[dict[str, np.ndarray], np.ndarray]) -> str:
    """The page's article blocks by the best sequence of labels, joined by spaces."""
    found = blocks(page or "")
    if not found:
        return ""
    (weights, edge), none = model, np.zeros(2)
    score, back = none, []
    for t, names in enumerate(block_features(found)):
        node = sum((weights.get(f, none) for f in names), none)
        if t:
            ways = score[:, None] + edge
            back.append(ways.argmax(0))
            score = ways.max(0) + node
        else:
            score = node
    label, labels = int(score.argmax()), []
    for step in [*reversed(back), None]:
        labels.append(label)
        label = int(step[label]) if step is not None else label
    return " ".join(text for (text, _, _), keep in zip(found, reversed(labels), strict=True) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page: (page_id, url, text, n_chars).

    The whole of ``html`` is read; NULL, empty and text-free pages give an empty
    text. Repeated rows each give a row. Broken markup is read as far as it goes.
    """
    model = trained()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(page, model) for page in batch["html"]]
            yield batch[["page_id", "url"]].assign(text=text, n_chars=[len(t) for t in text])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInPandas(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page."""
    return extract(read_table(spark, root, "pages"))
