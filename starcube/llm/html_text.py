"""The main text of web pages, by a linear-chain conditional random field.

A page becomes a row of leaf blocks: stretches of text between block-level
tags.  Each block has features of its ancestors (tags, words of their class
and id) and of its text (length, share of links, how it ends).  The field
weighs them, and how likely main text follows main text, and is trained on
pages whose main text is known.  Viterbi's algorithm then picks the likeliest
labels of all blocks of a page together.

Character references are decoded and white space in a block becomes one space.
Scripts, styles and comments in the markup are never text.  A null or empty
page, or one without main text, gives an empty text.  Broken markup is read as
far as it goes: tags may stay open, and an unfinished tag at the end is dropped.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from math import exp, log, sqrt

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
_HIDDEN = "script|style|noscript|template|svg|select|textarea|title"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    # Only a quote right after "=" opens a value that may hold ">".
    r"""|<(/?)([a-z][a-z0-9-]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)""", re.S | re.I)
_HINTS = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?([^"'>]*)""", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    features: list[str] = field(default_factory=list)


def leaf_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, with their features."""
    blocks: list[Block] = []
    stack: list[tuple[str, list[str]]] = []
    pieces: list[str] = []
    linked, in_link = 0, False

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            share = linked / max(1, sum(map(len, pieces)))
            features = {f for tag, hints in stack for f in (f"in {tag}", *hints)}
            features |= {"any", f"parent {stack[-1][0] if stack else ''}", f"length {len(text).bit_length()}",
                         f"links {round(share * 3)}", f"ends {text[-1] if not text[-1].isalnum() else 'word'}"}
            blocks.append(Block(text, sorted(features)))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        linked += len(text) * in_link

    end = 0
    for m in _MARKUP.finditer(html):
        add(html[end:m.start()])
        end = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            in_link = not m[2] if tag == "a" else in_link
            if tag == "br":
                add(" ")
            continue
        close_block()
        in_link = False
        if m[2]:
            if any(name == tag for name, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            if stack and stack[-1][0] == tag and tag in ("p", "li", "dt", "dd", "option", "tr", "td"):
                stack.pop()
            stack.append((tag, [f"named {w}" for h in _HINTS.findall(m[4]) for w in _WORD.findall(h.lower())] if m[4] else []))
    add(html[end:])
    close_block()
    return blocks


@dataclass(frozen=True)
class Extractor:
    """Weights of features for main text, and of main or other text (1, 0) after the same; ``moves[2]`` is for the first block."""

    weights: dict[str, float]
    moves: tuple[tuple[float, float], ...]

    def scores(self, blocks: list[Block]) -> list[float]:
        return [sum(self.weights.get(f, 0.0) for f in b.features) for b in blocks]

    def main(self, html: str) -> str:
        """The main text of one page."""
        blocks = leaf_blocks(html)
        best, steps = None, []
        for score in self.scores(blocks):
            if best is None:
                best = [self.moves[2][0], self.moves[2][1] + score]
                continue
            before = [max((0, 1), key=lambda k: best[k] + self.moves[k][label]) for label in (0, 1)]
            best = [best[before[y]] + self.moves[before[y]][y] + y * score for y in (0, 1)]
            steps.append(before)
        if best is None:
            return ""
        label = int(best[1] > best[0])
        labels = [label]
        for before in reversed(steps):
            labels.append(label := before[label])
        return "\n".join(b.text for b, y in zip(blocks, reversed(labels)) if y)


def _sum(a: float, b: float) -> float:
    return max(a, b) + log(1 + exp(-abs(a - b)))


def fit_extractor(pages: Iterable[tuple[str, str]], rounds: int = 8, rate: float = 0.5, decay: float = 1e-3) -> Extractor:
    """Learn from (html, main text) pairs, with the blocks of the main text on lines of their own.

    Each step follows the gradient of one page's log-likelihood: what its
    labels have of each feature and move, less what the model expects.
    """
    weights: dict[str, float] = {}
    moves, squares = [[0.0, 0.0] for _ in range(3)], {}
    known = []
    for html, text in pages:
        blocks, lines = leaf_blocks(html), set(text.split("\n"))
        known.append((blocks, [int(b.text in lines) for b in blocks]))

    def step(key, gradient: float, value: float) -> float:
        gradient -= decay * value
        squares[key] = squares.get(key, 1e-6) + gradient * gradient
        return value + rate * gradient / sqrt(squares[key])

    for _ in range(rounds):
        for blocks, labels in known:
            if not blocks:
                continue
            scores = Extractor(weights, ()).scores(blocks)
            ahead = [[moves[2][0], moves[2][1] + scores[0]]]
            for score in scores[1:]:
                ahead.append([_sum(ahead[-1][0] + moves[0][y], ahead[-1][1] + moves[1][y]) + y * score for y in (0, 1)])
            back = [[0.0, 0.0]]
            for score in reversed(scores[1:]):
                back.append([_sum(moves[y][0] + back[-1][0], moves[y][1] + score + back[-1][1]) for y in (0, 1)])
            back.reverse()
            total = _sum(*ahead[-1])
            surprise = [[0.0, 0.0] for _ in range(3)]
            for k, (block, label) in enumerate(zip(blocks, labels)):
                missing = label - exp(ahead[k][1] + back[k][1] - total)
                for f in block.features:
                    weights[f] = step(f, missing, weights.get(f, 0.0))
                for y in (0, 1):
                    if k == 0:
                        surprise[2][y] += (label == y) - exp(ahead[0][y] + back[0][y] - total)
                    for x in (0, 1) if k else ():
                        surprise[x][y] += ((labels[k - 1], label) == (x, y)) - exp(
                            ahead[k - 1][x] + moves[x][y] + y * scores[k] + back[k][y] - total)
            moves = [[step((x, y), surprise[x][y], moves[x][y]) for y in (0, 1)] for x in range(3)]
    return Extractor(weights, tuple(tuple(m) for m in moves))


def main_text(html: Column, model: Extractor) -> Column:
    """The main text of each page."""
    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([model.main(x.as_py() or "") for x in batch], pa.string())

    return extract(html)


def example_pages(count: int = 400, seed: int = 5) -> list[tuple[str, str]]:
    """Made-up pages with their main text, to train on where no labelled pages are at hand.

    Each has an article, in one of the usual containers, and a random choice
    of menus, headers, sidebars, notices, adverts, forms, reader comments and
    footers, around it and in it.
    """
    draw = random.Random(seed)

    def words(low: int, high: int) -> str:
        text = " ".join("".join(draw.choice(("ba", "ren", "ti", "so", "kel", "u", "mar", "ne")) for _ in range(draw.randint(1, 4)))
                        for _ in range(draw.randint(low, high)))
        return text.capitalize() + draw.choice((".", ".", ".", "?", ""))

    def links(low: int, high: int) -> str:
        return "".join(f"<li><a href='/{k}'>{words(1, 3)}</a></li>" for k in range(draw.randint(low, high)))

    def block(kind: str) -> str:
        box = draw.choice(("div", "section", "div"))
        name = draw.choice({
            "menu": ("nav", "menu", "navigation", "breadcrumb"), "header": ("header", "masthead", "banner", "site-header"),
            "side": ("sidebar", "related", "widget", "aside"), "notice": ("cookie-notice", "notice", "consent", "alert"),
            "advert": ("ad", "ads", "advert", "promo", "sponsored"), "form": ("newsletter", "subscribe", "search", "login"),
            "comments": ("comments", "comment-list", "replies", "discussion"), "footer": ("footer", "copyright", "site-footer"),
        }[kind])
        tag = {"menu": "nav", "header": "header", "side": "aside", "form": "form", "footer": "footer"}.get(kind, box)
        start, end = (f"<{tag}>", f"</{tag}>") if tag != box and draw.random() < 0.5 else (f'<{box} class="{name}">', f"</{box}>")
        if kind == "menu":
            return f"{start}<ul>{links(2, 8)}</ul>{end}"
        if kind == "form":
            return f"{start}<label>{words(1, 4)}</label><input name=q><button>{words(1, 2)}</button>{end}"
        if kind == "footer":
            return f"{start}&copy; {words(1, 3)} &middot; {words(2, 12)}{end}"
        inner = [f"<p>{words(2, 60)}</p>" if draw.random() < 0.5 else words(3, 30) for _ in range(draw.randint(1, 4))]
        return start + (f"<h3>{words(1, 4)}</h3>" if draw.random() < 0.3 else "") + "<br>".join(inner) + end

    pages = []
    for _ in range(count):
        main = [words(2, 12), *(words(1, draw.choice((4, 40, 120))) for _ in range(draw.randint(0, 9)))]
        parts = [f"<h1>{main[0]}</h1>", *(draw.choice(("<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}</b></p>", "<h2>{}</h2>", "<blockquote>{}</blockquote>",
                                                       "<ul><li>{}</li></ul>", "<pre>{}</pre>")).format(x) for x in main[1:])]
        for kind in ("advert", "side", "comments", "form", "notice"):
            if draw.random() < 0.15:
                parts.insert(len(parts) if kind == "comments" else draw.randint(1, len(parts)), block(kind))
        start, end = draw.choice((("<article>", "</article>"), ("<article>", "</article>"), ("<main>", "</main>"), ("<main><article>", "</article></main>"),
                                  ('<div class="content">', "</div>"), ('<div id="article-body">', "</div>"), ('<div class="post entry">', "</div>")))
        before = [block(k) for k in ("notice", "header", "menu", "advert", "form") if draw.random() < 0.5]
        after = [block(k) for k in ("comments", "side", "advert", "menu", "footer") if draw.random() < 0.5]
        html = f"<html><head><title>{main[0]}</title></head><body>{''.join(before)}{start}{''.join(parts)}{end}{''.join(after)}</body></html>"
        pages.append((html[:draw.randint(len(html) // 2, len(html))] if draw.random() < 0.05 else html, "\n".join(main)))
    return pages
