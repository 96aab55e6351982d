"""Find credentials in text.

One Aho-Corasick automaton looks for the fixed words that every kind of
credential starts with. Regular expressions run only where such a word stands,
anchored to it. Tokens that carry a checksum are reported only if it holds.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import lower_ascii

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def crc_base62(body: str) -> str:
    """CRC-32 of a token's random part as six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def _checksum_holds(found: re.Match) -> bool:
    token = found[1]
    return crc_base62(token[:-6]) == token[-6:]


@dataclass(frozen=True)
class Rule:
    """A kind of credential: the words it starts with, its pattern, and a test of what matched.

    A rule without words has nothing fixed to look for and scans the whole text.
    """

    kind: str
    words: tuple[str, ...]
    pattern: re.Pattern
    holds: Callable[[re.Match], bool]


RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII),
        lambda found: len(found[2]) >= 6,
    ),
    Rule("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda found: len(found[0]) >= 20),
    Rule("hex", (), re.compile(r"[0-9a-f]{24,}"), lambda found: True),
    Rule("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[pousr]_([A-Za-z0-9]{36})"), _checksum_holds),
    Rule("npm", ("npm_",), re.compile(r"npm_([A-Za-z0-9]{36})"), _checksum_holds),
)
KINDS = tuple(rule.kind for rule in RULES)
SPANS = "array<struct<kind: string, start: int, end: int>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


@cache
def _automaton() -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for number, rule in enumerate(RULES):
        for word in rule.words:
            words.add_word(word, (number, len(word)))
    words.make_automaton()
    return words


def find_secrets(text: str | None) -> list[dict]:
    """Spans of one text, by start and then by kind; offsets count characters.

    Within a kind, matches are taken from the left and don't overlap. A match
    whose test fails is dropped but still covers its characters.
    """
    if not text:
        return []
    starts: dict[int, set[int]] = {}
    for last, (number, length) in _automaton().iter(lower_ascii(text)):
        starts.setdefault(number, set()).add(last - length + 1)
    spans = []
    for number, rule in enumerate(RULES):
        if not rule.words:
            spans += [(found.start(), number, found.end()) for found in rule.pattern.finditer(text) if rule.holds(found)]
            continue
        free = 0
        for start in sorted(starts.get(number, ())):
            if start >= free and (found := rule.pattern.match(text, start)):
                free = found.end()
                if rule.holds(found):
                    spans.append((start, number, free))
    return [{"kind": KINDS[number], "start": start, "end": end} for start, number, end in sorted(spans)]


def _secret_spans(texts: pa.Array) -> pa.Array:
    return pa.array([find_secrets(text) for text in texts.to_pylist()], _SPANS_ARROW)


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``, the credentials' kinds and character spans. A null or empty text has none."""
    return docs.withColumn("secrets", F.arrow_udf(_secret_spans, SPANS)(F.col(text)))
