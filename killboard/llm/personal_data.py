"""Find and mask personal data in texts.

Regular expressions propose spans, checksums confirm those that have one (Luhn
for payment cards, the remainder by 97 for bank accounts), and words near a
span raise or lower its score.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from killboard.llm.batches import map_rows

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban")

_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match that starts inside a run of digits could always start at the run's head, so the
# lookbehinds change no match; they keep long runs from being scanned once per digit.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")

#: Score without context, and the words nearby that speak for or against a kind.
_BASE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9}
_FOR = {
    "email": ("mail", "contact", "write to"),
    "ip": ("address", "host", "server", "client", "login"),
    "card": ("card", "visa", "credit", "payment", "expires"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
}
_AGAINST = {
    "email": ("example",),
    "ip": ("version", "release", "section"),
    "card": ("order", "serial", "tracking", "isbn"),
    "phone": ("order", "serial", "score"),
    "iban": ("serial", "part no"),
}
_REACH = 40
_STEP = 0.1
#: Spans that score less, such as version numbers that look like addresses, are listed but not masked.
MASK_FROM = 0.5


def _whole_words(words: tuple[str, ...]) -> re.Pattern[str]:
    return re.compile(rf"\b(?:{'|'.join(words)})s?\b", re.IGNORECASE)


_HINTS = {kind: (_whole_words(_FOR[kind]), _whole_words(_AGAINST[kind])) for kind in KINDS}


class Span(NamedTuple):
    """A piece of personal data: code points ``start`` to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether a number's check digit fits the Luhn formula."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number without blanks leaves the remainder 1 by 97."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str):
    free = 0
    for m in _AT.finditer(text):
        start = at = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            free = m.end()
            yield start, free


def _ips(text: str):
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
               for p in m.group().split(".")):
            yield m.span()


def _cards(text: str):
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield m.span()


def _phones(text: str):
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
            yield m.span()


def _ibans(text: str):
    for m in _IBAN.finditer(text):
        found = m.group()
        while len(found) >= 15:  # words in capitals may follow the number
            if mod97(found.replace(" ", "")):
                yield m.start(), m.start() + len(found)
                break
            found = found.rpartition(" ")[0]


_FINDERS = dict(zip(KINDS, (_emails, _ips, _cards, _phones, _ibans), strict=True))


def _context(text: str, start: int, end: int) -> str:
    """The text around a span, without words that the reach cuts off."""
    low, high = max(0, start - _REACH), min(len(text), end + _REACH)
    while 0 < low < start and text[low - 1].isalnum():
        low += 1
    while end < high < len(text) and text[high].isalnum():
        high -= 1
    return f"{text[low:start]} | {text[end:high]}"


def find_spans(text: str | None) -> list[Span]:
    """All confirmed spans of a text, by kind as in ``KINDS``, then by start."""
    out = []
    for kind, finder in _FINDERS.items():
        for start, end in finder(text or ""):
            near = _context(text, start, end)
            good, bad = (bool(hint.search(near)) for hint in _HINTS[kind])
            score = _BASE[kind] + _STEP * (good - 2 * bad)
            out.append(Span(kind, start, end, round(min(1.0, score), 2)))
    return out


def mask(text: str | None, spans: list[Span], mask_from: float = MASK_FROM) -> str | None:
    """The text with each span that scores ``mask_from`` or more replaced by its kind.

    Kinds stand in angle brackets. Where spans overlap, one mark replaces them
    all, named for the first.
    """
    spans = [s for s in spans if s.score >= mask_from]
    if not spans:
        return text
    out, at = [], 0
    for s in sorted(spans, key=lambda s: (s.start, -s.end)):
        if s.start >= at:
            out += [text[at:s.start], f"<{s.kind}>"]
        at = max(at, s.end)
    return "".join([*out, text[at:]])


def find_personal_data(docs: DataFrame, mask_from: float = MASK_FROM) -> DataFrame:
    """Each document's personal data and its masked text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    doc_id, spans (kind, start, end, score; by kind, then start) and masked
    (the text with the spans replaced that score ``mask_from`` or more). A null
    text has no spans and stays null; repeated rows give repeated results.
    """
    def rows(cols):
        spans = [find_spans(t) for t in cols["text"]]
        return {"doc_id": cols["doc_id"], "spans": [[s._asdict() for s in x] for x in spans],
                "masked": [mask(t, x, mask_from) for t, x in zip(cols["text"], spans, strict=True)]}

    return map_rows(
        docs.select("doc_id", "text"), rows,
        "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint,score:double>>, "
        "masked string")


def span_list(spans, kinds: tuple[str, ...] = KINDS):
    """Column of spans as comma-joined ``kind:start:end``, for the given kinds."""
    kept = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(kept, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text`` and ``n_chars`` brought up to date.

    Spans that score less than ``MASK_FROM`` stay. Null texts stay null.
    """
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([mask(t, find_spans(t)) for t in texts], dtype=object)

    return docs.withColumn("text", masked("text")) \
        .withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars"))
