"""Labelled pages for the extraction model: common layouts with invented text.

Each layout lists its blocks as (markup path, kind of text, whether it is main
text). The words are made up; only their number, links and marks matter.
"""

from __future__ import annotations

import random

#: Blocks around an article, as (path, kind).
AROUND = (
    ("header", "line"), ("header h1", "line"), ("nav ul li", "links"), ("div.menu ul li", "links"), ("div.navbar", "links"),
    ("div.ad", "sentence"), ("div.ads", "line"), ("div.advert p", "sentence"), ("div.banner", "sentence"), ("div.sponsored p", "text"),
    ("aside p", "sentence"), ("aside ul li", "links"), ("div.sidebar p", "text"), ("div.related ul li", "links"), ("div.widget p", "sentence"),
    ("div.cookie p", "text"), ("div.notice", "sentence"), ("div.consent p", "sentence"), ("div.popup p", "sentence"), ("div.alert", "sentence"),
    ("form p", "sentence"), ("form label", "line"), ("div.newsletter form p", "sentence"), ("div.subscribe p", "sentence"), ("div.search form", "line"),
    ("div.comments p", "text"), ("section.comments div.comment p", "sentence"), ("ol.commentlist li p", "text"), ("div.comment", "text"),
    ("div.breadcrumb", "links"), ("div.share", "links"), ("div.social ul li", "links"), ("div.promo p", "sentence"), ("div.disclaimer p", "text"),
    ("footer", "rights"), ("footer p", "text"), ("div.footer p", "rights"), ("div.copyright", "rights"),
)
#: What holds an article, and its blocks.
MAIN = ("article", "main", "main article", "div.content", "div.article", "div.post div.entry", "div.main", "section.story", "div", "body")
BLOCKS = (("h1", "line"), ("p", "text"), ("p", "text"), ("p", "sentence"), ("h2", "line"), ("p", "text"), ("ul li", "sentence"),
          ("blockquote p", "text"), ("p", "short"), ("pre", "text"), ("table tr td", "short"), ("", "text"))


def _text(kind: str, rng: random.Random) -> str:
    words = lambda a, b: " ".join("".join(rng.choices("aeinorstlu", k=rng.randint(2, 8))) for _ in range(rng.randint(a, b)))
    if kind == "links":
        return " ".join(f'<a href="/x">{words(1, 3)}</a>' for _ in range(rng.randint(1, 3)))
    if kind == "rights":
        return f"&copy; {words(1, 4)} {words(3, 20)}."
    size = {"line": (2, 12), "short": (1, 6), "sentence": (4, 25), "text": (15, 160)}[kind]
    return words(*size) + ("" if kind == "line" else rng.choice((".", ".", ".", "!", "")))


def _put(path: str, text: str) -> str:
    tags = [t.partition(".") for t in path.split()]
    opened = "".join(f'<{t}{f" class={c}" if c else ""}>' for t, _, c in tags)
    return opened + text + "".join(f"</{t}>" for t, _, _ in reversed(tags))


def labelled_pages(n: int = 240, seed: int = 3) -> list[str]:
    """Pages in which the class ``labelmain`` marks the main text; the same for the same seed."""
    rng, pages = random.Random(seed), []
    for _ in range(n):
        around = [_put(path, _text(kind, rng)) for path, kind in rng.sample(AROUND, rng.randint(3, 9))]
        inside = [_put(path, _text(kind, rng)) for path, kind in rng.sample(AROUND[5:], rng.choice((0, 0, 1, 2)))]
        body = []
        for path, kind in [BLOCKS[0], *rng.choices(BLOCKS, k=rng.randint(1, 9))]:
            tags = path.split()
            body.append(f"<{'><'.join(tags)} class=labelmain>{_text(kind, rng)}</{'></'.join(reversed(tags))}>" if tags
                        else f"<div class=labelmain>{_text(kind, rng)}</div>")
        for part in inside:
            body.insert(rng.randint(1, len(body)), part)
        cut = rng.randint(1, len(around))
        pages.append("<html><body>" + "".join(around[:cut]) + _put(rng.choice(MAIN), "".join(body)) + "".join(around[cut:]) + "</body></html>")
    return pages
