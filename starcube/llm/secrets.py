"""Secrets in texts: fixed patterns, and values too hard to guess to be prose.

Three patterns find assignments, access keys and long hex strings.  A fourth
search takes the values that follow words like "password" or "credential" and
estimates how many guesses an attacker needs for each: the cheapest way to
cut the value into common words, dates, repeats, keyboard walks and single
unknown characters, found by dynamic programming over its positions.  An
unknown character costs as much as its class has members.  Values from
``min_guesses`` (a power of ten) on are secrets of kind "guess", unless a fixed
pattern already covers them.

Common words are a short list of password parts, then the words that stand in
most documents: all that stand in so many that up to ``MOST_WORDS`` do, since each
task holds them in memory.

A null or empty text holds no secrets.  Spans count code points, end exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from math import log10

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.session import materialize

KINDS = ("assign", "access", "hex", "guess")

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|credentials?|token|(?:api|access|private)[_-]?key|auth)"""
    r"""["'`]?\x20*(?::|=>?|\bis\b)\x20*["'`]?([^\s"'`<>,;]{6,})""", re.I | re.A)
# Every match of ASSIGN and CONTEXT contains one of these, in any case.
HINTS = ("pass", "pwd", "secret", "credential", "token", "key", "auth")

# Common parts of passwords and placeholders, most common first, then words that say something about a password.
WORDS = """password admin welcome login user test root guest master secret token default change changeme example
your here love dragon monkey sunshine princess shadow football baseball soccer hockey batman superman summer winter
spring autumn monday friday sunday january march april june july august october november december qwerty letmein
iloveyou hello hunter killer pepper ginger cookie cheese coffee orange banana apple purple silver golden yellow green
black white blue red star angel tiger lion eagle horse mustang ferrari porsche harley jordan michael thomas robert
daniel george andrew jessica jennifer michelle nicole ashley charlie william internet computer access server system
service database backup public private key value string none null true false the and for you my
required confidential incorrect correct invalid valid wrong missing needed necessary optional stored encrypted hashed
protected expired changed reset sensitive case unique private different something always never only also used sent shared
authentication authorization""".split()
MOST_WORDS, LONGEST_WORD = 50_000, 24
_RANKS = {word: rank for rank, word in reversed([*enumerate(WORDS, 1)])}
_PLAIN = str.maketrans("013457@$!", "oleastasi")
_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_KEYS = {key: (row, column) for row, keys in enumerate(_ROWS) for column, key in enumerate(keys)}
_DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?"
                   r"|(?:0?[1-9]|[12]\d|3[01])([-/.]?)(?:0?[1-9]|1[0-2])\2(?:19|20)?\d\d")
_LONGEST_REPEAT = 8
_PIECE = 0.3


def _walk_ends(text: str) -> list[int]:
    """For each start, the end of the run in which each key touches the last one, or follows it in code order."""
    ends = list(range(1, len(text) + 1))
    for i in range(len(text) - 2, -1, -1):
        (r0, c0), (r1, c1) = _KEYS.get(text[i], (9, 99)), _KEYS.get(text[i + 1], (-9, -99))
        if (abs(r0 - r1) <= 1 and abs(c0 - c1) <= 1) or ord(text[i + 1]) - ord(text[i]) in (1, -1):
            ends[i] = ends[i + 1]
    return ends


def _repeat_ends(text: str, unit: int) -> list[int]:
    """For each start, the end of the whole repeats of the ``unit`` characters there."""
    ends, same = [0] * len(text), 0
    for i in range(len(text) - unit - 1, -1, -1):
        same = same + 1 if text[i] == text[i + unit] else 0
        ends[i] = i + unit + same // unit * unit
    return ends


def _character_cost(character: str) -> float:
    """log10 of the number of characters of the same class: digits, small or capital letters, ASCII marks, all others."""
    if character.isascii():
        return 1.0 if character.isdigit() else log10(26) if character.isalpha() else log10(33)
    return 2.0


def common_words(text: DataFrame) -> dict[str, int]:
    """The rank of each common word, by the number of texts in the only column of ``text`` that hold it; one text is not enough."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text.columns[0]), F.lit(rf"(?<!\p{{L}})\p{{L}}{{3,{LONGEST_WORD}}}(?!\p{{L}})"), F.lit(0)))
    counted = text.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("texts")).filter("texts > 1")
    counted = materialize(counted, "common-words")
    often = counted.groupBy("texts").agg(F.count("*").alias("words")).orderBy(F.desc("texts")).collect()
    total = accumulate(row["words"] for row in often)
    least = min((row["texts"] for row, words in zip(often, total) if words <= MOST_WORDS), default=None)
    found = [row["word"] for row in counted.filter(F.col("texts") >= least).orderBy(F.desc("texts"), "word").collect()] if least else []
    return {word: rank for rank, word in reversed([*enumerate([*WORDS, *found], 1)])}


def guess_cost(value: str, ranks: dict[str, int] = _RANKS) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` needs, with the ranks of common words."""
    low = value.lower()
    low = low if len(low) == len(value) else value
    plain = low.translate(_PLAIN)
    costs = [0.0, *accumulate(map(_character_cost, value))]
    best = [0.0] + [float("inf")] * len(value)
    walks, repeats = _walk_ends(low), [(unit, _repeat_ends(value, unit)) for unit in range(1, _LONGEST_REPEAT + 1)]

    def offer(start: int, end: int, cost: float) -> None:
        best[end] = min(best[end], best[start] + cost + _PIECE)

    for i in range(len(value)):
        best[i + 1] = min(best[i + 1], best[i] + costs[i + 1] - costs[i])
        for end in range(i + 2, min(len(value), i + LONGEST_WORD) + 1):
            if rank := ranks.get(low[i:end]) or ranks.get(plain[i:end]):
                offer(i, end, log10(rank) + 0.3 * (low[i:end] != value[i:end]) + 0.3 * (low[i:end] not in ranks))
        if date := _DATE.match(low, i):
            offer(i, date.end(), 2.0 if date.end() - i == 4 else 4.3)
        for unit, ends in repeats:
            if (end := ends[i]) >= i + 2 * unit:
                offer(i, end, costs[i + unit] - costs[i] + log10((end - i) // unit))
        if (end := walks[i]) - i >= 3 and (i == 0 or walks[i - 1] < end):
            offer(i, end, log10(47 * (end - i)))
    return best[-1]


def secrets_of(text: str, min_guesses: float, ranks: dict[str, int] = _RANKS) -> list[dict]:
    """All secrets of one text by start, then in the order of ``KINDS``."""
    found = [("hex", m.start(), m.end(), None) for m in HEX.finditer(text)]
    found += [("access", m.start(), m.end(), None) for m in ACCESS.finditer(text)]
    low = text.lower()
    if any(hint in low for hint in HINTS):
        found += [("assign", m.start(), m.end(), None) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
        spans = sorted((a, b) for _, a, b, _ in found)
        reach = [0, *accumulate((b for _, b in spans), max)]  # how far the first spans go
        for m in CONTEXT.finditer(text):
            start, end = m.span(1)
            if reach[bisect_right(spans, start, key=lambda span: span[0])] < end and (cost := guess_cost(m[1], ranks)) >= min_guesses:
                found.append(("guess", start, end, cost))
    found.sort(key=lambda x: (x[1], KINDS.index(x[0])))
    return [{"kind": k, "start": a, "end": b, "log10_guesses": c} for k, a, b, c in found]


def find_secrets(text: Column, min_guesses: float = 8.0, ranks: dict[str, int] = _RANKS) -> Column:
    """The secrets of each text, as an array of (kind, start, end, log10_guesses).

    ``ranks`` are those of ``common_words``; without them, prose may look hard to guess.
    """
    schema = "array<struct<kind:string,start:int,end:int,log10_guesses:double>>"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("log10_guesses", pa.float64())]))

    @F.arrow_udf(schema)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([secrets_of(x.as_py() or "", min_guesses, ranks) for x in batch], kind)

    return scan(text)
