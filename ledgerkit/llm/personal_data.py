"""Personal data in texts, found at anchors and read by local parsers.

One Aho-Corasick automaton finds the places worth a look: at-signs, schemes,
plus signs and neighbouring digits, and words that introduce an identifier.
At each, a small parser expands to the boundaries and validates what it finds.
Offsets are code points, the end exclusive.
"""

from __future__ import annotations

import functools
import itertools
import re
import string

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "login", "account")
SPANS = "array<struct<kind:string,start:int,end:int>>"
# Words before an account number, a secret or another identifier.
CUES = ("account", "apiKey", "api_key", "apikey", "iban", "passport", "password", "secret", "ssn", "token")

LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"//[^\s/?#@:]+(?::[^\s/?#@]*)?@[A-Za-z0-9.-]+")
ACCOUNT = re.compile(r"""(?![A-Za-z])[ "']{0,2}[=:#]? ?["']?([A-Za-z0-9][A-Za-z0-9_-]{7,})""")


@functools.cache
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    words = {"@": "email", "://": "login"}
    for a, b in itertools.product(string.digits, repeat=2):
        words[f"{a}.{b}"] = "ip"
        words |= {f"{a}{gap}{b}": "card" for gap in ("", " ", "-")}
    words |= {f"+{a}": "phone" for a in string.digits}
    words |= {form: "account" for cue in CUES for form in (cue, cue[0].upper() + cue[1:], cue.upper())}
    for word, kind in words.items():
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def _run(text: str, at: int, low: int, chars: frozenset[str]) -> tuple[int, int]:
    """The longest run of ``chars`` around ``at`` that doesn't begin before ``low``."""
    begin, end = at, at
    while begin > low and text[begin - 1] in chars:
        begin -= 1
    while end < len(text) and text[end] in chars:
        end += 1
    return begin, end


def find(text: str) -> list[tuple[str, int, int]]:
    """All spans of a text, by kind as in ``KINDS``, then by start."""
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    read = dict.fromkeys(KINDS, 0)                       # how far each kind has read
    plain = 0                                            # end of the last word with too few digits
    for last, (kind, length) in anchors().iter(text):
        at, low, out = last + 1 - length, read[kind], spans[kind]
        if at < low:
            continue
        if kind == "email":
            begin, _ = _run(text, at, low, LOCAL)
            if begin < at and (m := DOMAIN.match(text, at + 1)):
                out.append((begin, m.end()))
                read[kind] = m.end()
        elif kind == "ip":
            begin, read[kind] = _run(text, at, low, IP_CHARS)
            out += [m.span() for m in IP.finditer(text, begin, read[kind])
                    if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        elif kind == "card":
            begin, read[kind] = _run(text, at, low, CARD_CHARS)
            for m in CARD.finditer(text, begin, read[kind]):
                digits = m[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and luhn(digits):
                    out.append(m.span())
        elif kind == "phone":
            if m := PHONE.match(text, at):
                read[kind] = m.end()
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    out.append(m.span())
        elif kind == "login":
            if m := LOGIN.match(text, at + 1):
                out.append((m.start() + 2, m.end()))
                read[kind] = m.end()
        elif last + 1 >= plain and (m := ACCOUNT.match(text, last + 1)):
            if sum(c.isdigit() for c in m[1]) >= 4:
                out.append(m.span(1))
                read[kind] = m.end()
            else:
                plain = m.end()                          # cues inside it have no more digits after them
    return [(kind, a, b) for kind in KINDS for a, b in spans[kind]]


IP_CHARS = frozenset(string.digits + ".")
CARD_CHARS = frozenset(string.digits + " -")


def mask(text: str) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, done, until = [], 0, 0
    for kind, a, b in sorted(find(text), key=lambda s: (s[1], -s[2])):
        if a >= until:
            out += [text[done:a], f"[{kind.upper()}]"]
        done = until = max(until, b)
    return "".join(out) + text[done:]


def spans_in(text: Column) -> Column:
    """Spans of each text as ``array<struct<kind, start, end>>``; empty for a null."""
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find(t)] if t else []
                          for t in texts])
    return spans(text)


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data masked in ``text_col``; texts without any, and nulls, stay as they are."""
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: mask(t) if t else t)
    return docs.withColumn(text_col, masked(text_col))
