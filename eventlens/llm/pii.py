"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh them.

Spans are in code points, with exclusive ends. Every pattern is written so that
a text of any length is scanned in linear time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9]{4})")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_DIGITS = re.compile(r"[0-9]")

#: Characters of an account number (IBAN) by country.
ACCOUNT_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}


def _account(groups: str, rest: str) -> re.Pattern:
    """The part of an account number after its check digits, written together or in groups of four."""
    return re.compile(f"(?: ?[A-Z0-9]{{4}}){{{groups}}}{rest}(?![A-Za-z0-9])")


_ACCOUNT_REST = {n: _account(str(n // 4 - 1), f" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "") for n in set(ACCOUNT_LENGTHS.values())}
_OTHER_REST = _account("2,7", "(?: ?[A-Z0-9]{1,3})?")

#: Words that speak for a kind when they stand shortly before or after a span.
CONTEXT = {
    "email": ("mail", "contact", "write", "kontakt", "correo", "courriel"),
    "ip": ("ip", "host", "server", "address", "login", "adresse"),
    "card": ("card", "visa", "mastercard", "amex", "credit", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "telefon", "appel", "llamar"),
    "iban": ("iban", "bank", "account", "transfer", "konto", "compte", "cuenta"),
    "ssn": ("ssn", "social", "security", "taxpayer"),
}
#: Words that speak against personal data, such as those of version and part numbers.
AGAINST = ("version", "release", "build", "isbn", "issn", "part", "example")
NEAR = 40
_WORD = re.compile(r"[^\W\d_]+")


class Rule(NamedTuple):
    """How a kind is weighed: its score as found, and the least score that counts."""

    start: float
    least: float = 0.0


#: Pattern and checksum alone decide on the first five kinds; a social security number needs a word that speaks for it.
RULES = {"email": Rule(0.8), "ip": Rule(0.6), "card": Rule(0.8), "phone": Rule(0.6), "iban": Rule(0.9), "ssn": Rule(0.4, 0.6)}


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    return sum(sum(divmod(int(d) * 2, 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an account number without spaces has the right check digits."""
    return 15 <= len(iban) <= 34 and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their at signs: the name reaches left as far as its characters and the last address allow."""
    end = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            yield start, end


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers as long as their country has them; those of other countries reach as far as the pattern does."""
    end = 0
    for m in _ACCOUNT.finditer(text):
        rest = _ACCOUNT_REST.get(ACCOUNT_LENGTHS.get(m[1]), _OTHER_REST).match(text, m.end())
        if m.start() >= end and rest and mod97(text[m.start():rest.end()].replace(" ", "")):
            end = rest.end()
            yield m.start(), end


def matches(pattern: re.Pattern, accept: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Spans of the pattern's matches, left to right, that pass ``accept``."""
    return lambda text: (m.span() for m in pattern.finditer(text) if accept(m[0]))


def _digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


FINDERS = {
    "email": emails,
    "ip": matches(_IP, lambda m: all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.split("."))),
    "card": matches(_CARD, lambda m: 13 <= len(d := _digits(m)) <= 19 and luhn(d)),
    "phone": matches(_PHONE, lambda m: 9 <= len(_digits(m)) <= 15),
    "iban": accounts,
    "ssn": matches(_SSN, lambda m: True),
}


def weigh(kind: str, text: str, start: int, end: int) -> float:
    """The score of a span: 0.3 more if a word near it speaks for its kind, 0.3 less if one speaks against it."""
    around = {w.lower() for w in _WORD.findall(text[max(0, start - NEAR):start] + " " + text[end:end + NEAR])}
    score = RULES[kind].start + 0.3 * (not around.isdisjoint(CONTEXT[kind])) - 0.3 * (not around.isdisjoint(AGAINST))
    return min(1.0, max(0.0, score))


def find(text: str | None) -> list[dict]:
    """All findings in a text, by kind and start."""
    found = []
    for kind in KINDS if text else ():
        for start, end in FINDERS[kind](text):
            score = weigh(kind, text, start, end)
            if score >= RULES[kind].least:
                found.append({"kind": kind, "start": start, "end": end, "score": score})
    return found


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``findings``: an array of (kind, start, end, score) by kind in the order of ``KINDS``, then start.

    Findings of one kind do not overlap; those of two kinds may. A null or
    empty text has none. Rows and other columns stay; an older ``findings``
    column is replaced.
    """
    shape = F.lit(None).cast("array<struct<kind:string,start:int,end:int,score:double>>")
    rows = docs.withColumn("findings", shape)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("findings")
            found = [find(t.as_py()) for t in batch.column(text_col)]
            yield batch.set_column(place, batch.schema.field(place), pa.array(found, batch.schema.field(place).type))

    return rows.mapInArrow(step, rows.schema)


def redacted(text: Column, findings: Column) -> Column:
    """The text with every finding replaced by its kind in square brackets; overlapping findings become one."""
    first = F.array_sort(F.transform(findings, lambda f: F.struct(f["start"], f["end"], f["kind"])))
    none = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def add(done: Column, f: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(f["start"] - done["at"], F.lit(0)))
        mark = F.when(f["start"] >= done["at"], F.concat(gap, F.lit("["), F.upper(f["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.concat(done["out"], mark).alias("out"), F.greatest(done["at"], f["end"]).alias("at"))

    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(findings) > 0, F.aggregate(first, none, add, rest)).otherwise(text)
