"""Personal data found by anchors.

One pass of an Aho-Corasick automaton finds the few characters that every kind
of personal data must hold: an at-sign, a scheme, a plus before a digit, two
digits side by side, or the name of an account number. A parser for the kind
then finds where the entry begins and ends around the anchor, and checks it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds with a fixed form first, in the order in which spans are reported.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "url")

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
URL = r"[A-Za-z][A-Za-z0-9+.-]*://[^\s<>\"']+"
# What may stand between a cue and its value.
AFTER_CUE = r"[\s]{0,3}(?:number|no\.?|id)?[\s]{0,3}[:=#]?[\s]{0,3}[\"']?"
# A value begins with a run that holds a digit. Account numbers may be printed in
# groups; those of an IBAN hold letters too, and only its last one is shorter.
IBAN = r"[A-Z]{2}[0-9]{2}(?:[ \xa0][A-Z0-9]{4}){0,7}[ \xa0](?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4}(?![A-Za-z0-9])"
GROUPS = r"(?=[A-Za-z-]*[0-9])[A-Za-z0-9-]+(?:[ \xa0][0-9]+(?![A-Za-z0-9]|[.,:/-][0-9]))*"
ACCOUNT = rf"{AFTER_CUE}(?P<value>{IBAN}|{GROUPS})"
# A secret in quotes ends with them; others run on over the signs that keys are made of.
QUOTED = r"(?<=\")(?![,:;.)\]}])(?=[^\"\s]*[0-9])[^\"\s]{6,}(?=\")|(?<=')(?![,:;.)\]}])(?=[^'\s]*[0-9])[^'\s]{6,}(?=')"
KEY = r"(?=[A-Za-z-]*[0-9])[A-Za-z0-9-]{6,}(?:[_.~+/=]+[A-Za-z0-9-]+)*=*"
SECRET = rf"{AFTER_CUE}(?P<value>{QUOTED}|{KEY})"

ACCOUNT_CUES = ("account", "iban", "passport", "social security", "ssn")
SECRET_CUES = ("password", "token", "api_key", "secret")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
DIGITS = "0123456789"


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in DIGITS)


class Finder:
    """Finds the spans of all kinds in a text, in one pass over its anchors."""

    def __init__(self):
        from ahocorasick import Automaton

        self.anchors = Automaton()
        for a, b in product(DIGITS, DIGITS):
            self.anchors.add_word(f"{a}.{b}", ("ip", 3))
            for between in ("", " ", "-"):
                self.anchors.add_word(a + between + b, ("card", 2 + len(between)))
        for d in DIGITS:
            self.anchors.add_word(f"+{d}", ("phone", 2))
        for parser, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
            for cue in cues:
                for form in {cue, cue.upper(), cue.capitalize()}:
                    self.anchors.add_word(form, (parser, len(form)))
        self.anchors.add_word("@", ("email", 1))
        self.anchors.add_word("://", ("url", 3))
        self.anchors.make_automaton()
        patterns = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE, "account": ACCOUNT, "secret": SECRET, "url": URL}
        self.parsers = {name: re.compile(p) for name, p in patterns.items()}

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        """(kind, start, end) in code points, end exclusive, by kind and then start."""
        found: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
        ends = dict.fromkeys(KINDS, 0)  # spans of a kind do not overlap
        for last, (parser, size) in self.anchors.iter(text or ""):
            kind = "account" if parser == "secret" else parser
            start, free = last - size + 1, ends[kind]
            if start < free:
                continue
            if kind in ("email", "url"):
                allowed = LOCAL_PART if kind == "email" else SCHEME
                while start > free and text[start - 1] in allowed:
                    start -= 1
            elif kind == "ip":
                while start > free and text[start - 1] in DIGITS:
                    start -= 1
            elif kind == "account":
                start += size
            match = self.parsers[parser].match(text, start)
            if not match:
                continue
            start, end = match.span("value") if kind == "account" else match.span()
            # An entry of the right form that fails its check is passed over as a whole.
            ends[kind] = end
            if self.is_valid(kind, text[start:end]):
                found[kind].append((kind, start, end))
        return [span for kind in KINDS for span in found[kind]]

    @staticmethod
    def is_valid(kind: str, entry: str) -> bool:
        if kind == "ip":
            values = [p.lstrip("0") or "0" for p in entry.split(".")]
            return all(len(v) <= 3 and int(v) <= 255 for v in values)
        if kind == "card":
            return 16 <= len(digits := _digits(entry)) <= 19 and passes_luhn(digits)
        if kind == "phone":
            return 8 <= len(_digits(entry)) <= 15
        if kind == "account":
            return len("".join(entry.split())) >= 6
        return True


def spans_of(text: Column) -> Column:
    """Spans of personal data as an array of (``kind``, ``start``, ``end``); empty for null or empty texts."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = Finder()
        for batch in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in finder.spans(t)] for t in batch], dtype=object)

    return find(text)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``documents`` (``doc_id``, ``text``).

    Base kinds (email, ip, card, phone) are leftmost and do not overlap within
    a kind; account numbers and web addresses are added. Repeated rows and null
    ids come back as they are; other columns are ignored.
    """
    return documents.select("doc_id", spans_of(F.col("text")).alias("spans"))


def redact(text: Column, kinds: tuple[str, ...] = (*BASE_KINDS, "account")) -> Column:
    """The text with every span of ``kinds`` replaced by its kind in brackets; null stays null."""

    @F.pandas_udf("string")
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = Finder()
        for batch in batches:
            yield pd.Series([_replaced(t, finder, kinds) for t in batch], dtype=object)

    return replace(text)


def _replaced(text: str | None, finder: Finder, kinds: tuple[str, ...]) -> str | None:
    if not text:
        return text
    parts, done = [], 0
    for kind, start, end in sorted((s for s in finder.spans(text) if s[0] in kinds), key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
