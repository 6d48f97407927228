"""Find and mask personal data in texts.

Regular expressions propose spans, checksums confirm the kinds that have one
(Luhn for payment cards, mod-97 for bank account numbers), and words nearby
raise or lower a span's score.  E-mail and IP addresses, long card numbers and
international phone numbers are certain by their form and always reported.
Other kinds are reported only when checksum and context speak for them.

The patterns avoid repeated rescans of long runs, so the time for a text grows
with its length, whatever it holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.llm.batches import per_task, texts

BASE_KINDS = ("email", "ip", "card", "phone")
EXTRA_KINDS = ("iban", "short_card", "national_id")
MIN_SCORE = 0.6
CONTEXT_CHARS = 48

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# May take in the words behind the account number, another number too.
IBAN = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b))")
# Characters of an account number in each country that issues them.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# Words that make a nearby number more likely to be what its form suggests, and less likely.
CONTEXT = {
    "iban": re.compile(r"iban|account|bank|konto|compte|cuenta|bic", re.I),
    "short_card": re.compile(r"card|visa|amex|credit|karte|carte|tarjeta", re.I),
    "national_id": re.compile(r"ssn|social security|national id|tax id", re.I),
}
OTHER_NUMBER = re.compile(r"order|invoice|serial|version|isbn|rechnung|facture|pedido", re.I)
# Score by form and checksum alone.
FORM_SCORE = {"iban": 0.8, "short_card": 0.4, "national_id": 0.4}


class Span(NamedTuple):
    kind: str
    start: int  # characters, end exclusive
    end: int
    score: float


def digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def luhn(number: str) -> bool:
    """Whether the digits of a card number agree with its check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether a bank account number agrees with its check digits (ISO 7064)."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Bank account numbers with right check digits, cut to their country's length where that is known."""
    used = 0
    for match in IBAN.finditer(text):
        start, end = match.span(1)
        if start < used:
            continue
        if length := IBAN_LENGTHS.get(text[start:start + 2]):
            places = [i for i in range(start, end) if text[i] != " "]
            if len(places) < length:
                continue
            end = places[length - 1] + 1
            if text[end:end + 1].isalnum():
                continue
        if mod97(text[start:end].replace(" ", "")):
            used = end
            yield start, end


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: a domain, and the mailbox letters before its @."""
    used = 0
    for domain in DOMAIN.finditer(text):
        start = at = domain.start()
        while start > used and text[start - 1] in MAILBOX:
            start -= 1
        if start < at:
            used = domain.end()
            yield start, used


def context_score(kind: str, text: str, start: int, end: int) -> float:
    near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
    return round(FORM_SCORE[kind] + 0.4 * bool(CONTEXT[kind].search(near)) - 0.3 * bool(OTHER_NUMBER.search(near)), 2)


def find_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """All spans, by kind as listed in BASE_KINDS and EXTRA_KINDS, then by place."""
    found = [Span("email", a, b, 1.0) for a, b in emails(text)] if "@" in text else []
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            found.append(Span("ip", *match.span(), 1.0))
    extra = []
    for match in CARD.finditer(text):
        size = match.end() - match.start()
        if size >= 13 and size <= 37:  # 13 to 19 digits with separators
            number = digits(match[0])
            if 13 <= len(number) <= 19 and luhn(number):
                if len(number) >= 16:
                    found.append(Span("card", *match.span(), 1.0))
                else:
                    extra.append(Span("short_card", *match.span(), context_score("short_card", text, *match.span())))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 8 <= len(digits(match[0])) <= 15:
                found.append(Span("phone", *match.span(), 1.0))
    accounts = [Span("iban", a, b, context_score("iban", text, a, b)) for a, b in ibans(text)]
    ids = [Span("national_id", *m.span(), context_score("national_id", text, *m.span())) for m in NATIONAL_ID.finditer(text)]
    return found + [span for span in [*accounts, *extra, *ids] if span.score >= min_score]


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind, such as ``<EMAIL>``; overlapping spans become one."""
    out, at = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= at:
            out += [text[at:span.start], f"<{span.kind.upper()}>"]
        at = max(at, span.end)
    return "".join([*out, text[at:]])


SPAN_SCHEMA = "array<struct<kind:string,start:long,end:long,score:double>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE, masked: bool = True) -> DataFrame:
    """``docs`` with ``spans`` and, if ``masked``, ``masked_text``, in place of columns of these names.

    Reads ``text``; NULL and empty texts have no spans, and a NULL text stays NULL.
    Every row is kept, repeated ones too.  ``masked=False`` leaves the text itself
    out of the result.
    """
    columns = [c for c in docs.columns if c not in ("spans", "masked_text")]
    docs = docs.select(*[F.col(f"`{c}`") for c in columns])
    kept = docs if masked else docs.drop("text")
    schema = kept.withColumn("spans", F.lit(None).cast(SPAN_SCHEMA)).schema
    if masked:
        schema = schema.add("masked_text", "string")
    carried = kept.columns

    def prepare():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            values = texts(batch, "text")
            spans = [find_spans(text, min_score) for text in values]
            new = [pa.array([[span._asdict() for span in row] for row in spans], SPAN_TYPE)]
            if masked:
                known = batch.column("text").is_valid().to_pylist()
                new.append(pa.array([mask(text, row) if valid else None for text, row, valid in zip(values, spans, known)],
                                    pa.string()))
            return pa.RecordBatch.from_arrays([batch.column(c) for c in carried] + new, schema.names)
        return step
    return docs.mapInArrow(per_task(prepare), schema)
