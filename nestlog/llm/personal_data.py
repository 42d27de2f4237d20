"""Personal data in texts, found from anchors.

An Aho-Corasick automaton finds the places where personal data can begin or
must pass through: at-signs, digits, plus signs, the schemes of web addresses,
and words that name an identifier. A parser for each kind of anchor then
expands it to its boundaries and validates what it found:

- email: a name before the at-sign and a dotted host name after it
- ip: four dotted numbers of at most 255
- card: 14 to 19 digits, single spaces or hyphens between them, with a right
  check digit
- phone: a plus sign and 10 to 15 digits
- address: a web address that carries a user's name
- account: the value after a word such as "account", "iban" or "token"

Every parser starts behind what its kind has taken before, so the time grows
with the length of the text alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestlog.llm import text

KINDS = ("email", "ip", "card", "phone", "address", "account")
SCHEMES = ("http://", "https://", "ftp://", "sftp://", "ssh://")
IDENTIFIERS = (
    "account",
    "api_key",
    "apikey",
    "iban",
    "passport",
    "password",
    "passwd",
    "secret",
    "ssn",
    "token",
)
SPANS = "array<struct<kind:string,begin:int,end:int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBER = re.compile(r"[0-9]+")
_FOUR_NUMBERS = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NAMED_HOST = re.compile(r"[A-Za-z0-9._%+-]+(?::[^\s@/]*)?@[A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?(?:/[^\s\"'<>]*)?")
# An optional word, a separator and an optional quote stand before the value.
_VALUE = re.compile(r"(?: (?:no|number|id))?\.? ?[:=#] ?[\"']?([A-Za-z0-9][A-Za-z0-9_+/-]{6,}[A-Za-z0-9])")


@cache
def _automaton():
    import ahocorasick

    anchors = ahocorasick.Automaton()
    for digit in "0123456789":
        anchors.add_word(digit, ("digit", 1))
    anchors.add_word("@", ("at", 1))
    anchors.add_word("+", ("plus", 1))
    for scheme in SCHEMES:
        anchors.add_word(scheme, ("scheme", len(scheme)))
    for word in IDENTIFIERS:
        for form in {word, word.upper(), word.capitalize()}:
            anchors.add_word(form, ("identifier", len(form)))
    anchors.make_automaton()
    return anchors


def _check_digit_is_right(digits: str) -> bool:
    """Luhn: every second digit from the right is doubled, less 9 if over 9."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find(content: str) -> list[tuple[int, int, int]]:
    """Spans of one text as (begin, index in KINDS, end), in that order."""
    spans = []
    # Where the next email, number of an ip and digits of a card can begin.
    email_from = ip_from = card_from = 0
    for last, (anchor, length) in _automaton().iter(content):
        at = last + 1 - length
        if anchor == "digit":
            if at >= ip_from:
                found = _FOUR_NUMBERS.match(content, at)
                ip_from = (found or _NUMBER.match(content, at)).end()
                if found and all(len(n) <= 3 and int(n or 0) <= 255 for n in (g.lstrip("0") for g in found.groups())):
                    spans.append((at, 1, ip_from))
            if at >= card_from and (found := _DIGITS.match(content, at)):
                card_from = found.end()
                if 14 <= card_from - at <= 37:
                    digits = re.sub("[ -]", "", found[0])
                    if 14 <= len(digits) <= 19 and _check_digit_is_right(digits):
                        spans.append((at, 2, card_from))
        elif anchor == "at":
            begin = at
            while begin > email_from and content[begin - 1] in _LOCAL:
                begin -= 1
            if begin < at and (found := _HOST.match(content, at)):
                email_from = found.end()
                spans.append((begin, 0, email_from))
        elif anchor == "plus":
            if found := _PHONE.match(content, at):
                if 10 <= sum(c.isdigit() for c in found[0]) <= 15:
                    spans.append((at, 3, found.end()))
        elif anchor == "scheme":
            if found := _NAMED_HOST.match(content, last + 1):
                spans.append((at, 4, found.end()))
        elif at == 0 or not content[at - 1].isalnum():
            found = _VALUE.match(content, last + 1)
            if found and any(c.isdigit() for c in found[1]):
                spans.append((found.start(1), 5, found.end(1)))
    return sorted(set(spans))


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = np.array(KINDS, object)
    for batch in batches:
        for rows, _, _ in text.blocks([batch]):
            found = [find(t) if t else [] for t in rows.column("text").to_pylist()]
            flat = np.array([s for spans in found for s in spans], np.int32).reshape(-1, 3)
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            spans = pa.StructArray.from_arrays(
                [pa.array(kinds[flat[:, 1]], pa.string()), pa.array(flat[:, 0]), pa.array(flat[:, 2])],
                names=["kind", "begin", "end"],
            )
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), spans)], names=["doc_id", "spans"]
            )


def personal_data(docs: DataFrame) -> DataFrame:
    """Where each document holds personal data: doc_id and spans, a list of
    (kind, begin, end) in code points, the end exclusive, by begin and then in
    the order of KINDS.

    ``docs`` needs doc_id and text; other columns are ignored. Spans of
    different kinds may overlap. A null or empty text has none. Every row gives
    one row, also where a doc_id is null or repeats.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_searched, f"doc_id long, spans {SPANS}")


def _masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        clean = []
        for content in rows.column("text").to_pylist():
            parts, done = [], 0
            for begin, kind, end in find(content) if content else []:
                if begin >= done:
                    parts += [content[done:begin], f"[{KINDS[kind]}]"]
                done = max(done, end)
            clean.append("".join([*parts, content[done:]]) if parts else content)
        at = rows.schema.get_field_index("text")
        yield rows.set_column(at, "text", pa.array(clean, rows.schema.field(at).type))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with the name of its kind in place of every span, such as
    "[email]". Spans that overlap become one, named by the first. All columns
    are kept."""
    return docs.mapInArrow(_masked, docs.schema)
