"""Personal data in texts: patterns propose, checksums confirm, nearby words decide.

Every pattern is anchored so that a long run of letters or digits is read once.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.llm.tables import read
from pairsim.udfs import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

#: Kinds in their order of output. The first four are always reported if valid.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_phone", "social_security")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}")
NATIONAL_PHONE = re.compile(r"(?<![\w+.)-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])")
SOCIAL_SECURITY = re.compile(r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])")

#: Countries by the length of their account numbers, with those that use such numbers unregistered.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
#: What follows the start of an account number, by country.
IBAN_REST = {
    country: re.compile(rf"(?: ?[A-Z0-9]){{{size - 4}}}(?![A-Za-z0-9])") for size, countries in IBAN_COUNTRIES.items() for country in countries.split()
}

#: Words that speak for a kind when they stand near a match, in the four languages of the corpus.
CONTEXT = {
    "iban": re.compile(r"\b(?:iban|account|bank|transfer|konto|überweisung|compte|virement|cuenta|banco)\b", re.I),
    "national_phone": re.compile(r"\b(?:phone|tel|telephone|call|mobile|cell|fax|telefon|handy|téléphone|appelez|teléfono|móvil)\b", re.I),
    "social_security": re.compile(r"\b(?:ssn|social security|security number|taxpayer)\b", re.I),
}
#: Characters on either side in which context words are looked for.
REACH = 60
#: The score of a match by its pattern and checksum alone, and what a context word adds.
PATTERN_SCORE = {"email": 0.9, "ip": 0.8, "card": 0.9, "phone": 0.8, "iban": 0.8, "national_phone": 0.4, "social_security": 0.4}
CONTEXT_SCORE = 0.35


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """The check sum of payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod_97(account: str) -> bool:
    """The check sum of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that don't overlap, found from their @ signs."""
    done = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            done = m.end()
            yield start, done


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Valid account numbers, each as long as its country has them, whatever follows."""
    done = 0
    for m in IBAN_START.finditer(text):
        rest = IBAN_REST.get(m[0][:2])
        if m.start() >= done and rest and (end := rest.match(text, m.end())) and mod_97((m[0] + end[0]).replace(" ", "")):
            done = end.end()
            yield m.start(), done


def small_parts(address: str) -> bool:
    return all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in address.split("."))


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Matches that pass the validator of their kind."""
    if "@" in text:
        for start, end in emails(text):
            yield "email", start, end
    for m in IP.finditer(text):
        if small_parts(m[0]):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := digits_of(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= len(digits_of(m[0])) <= 15:
                yield "phone", *m.span()
    for start, end in accounts(text):
        yield "iban", start, end
    for kind, pattern in (("national_phone", NATIONAL_PHONE), ("social_security", SOCIAL_SECURITY)):
        for m in pattern.finditer(text):
            yield kind, *m.span()


def find_spans(text: str, threshold: float = 0.7) -> list[Span]:
    """All personal data of a text, by kind and then by start.

    The four base kinds are reported whenever they are valid. The others need a
    score of ``threshold``, which weak patterns reach only near a context word,
    and give way to a base span that they overlap.
    """
    if not re.search("[0-9@]", text):
        return []
    found, base = [], []
    for kind, start, end in proposals(text):
        near = CONTEXT.get(kind)
        score = PATTERN_SCORE[kind]
        if near and (near.search(text, max(0, start - REACH), start) or near.search(text, end, end + REACH)):
            score = min(1.0, score + CONTEXT_SCORE)
        if kind in BASE_KINDS:
            base.append((start, end))
        elif score < threshold or any(a < end and start < b for a, b in base):
            continue
        found.append(Span(kind, start, end, score))
    return found


def redact(text: str, spans: list[Span]) -> str:
    """The text with each stretch of personal data replaced by its kind in brackets."""
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            parts += [text[at : span.start], f"[{span.kind}]"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


SPANS = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``found`` (spans in code points) and ``redacted``.

    ``redacted`` is null where nothing was found. A null text counts as empty and
    has no spans; repeated rows are searched each; other columns are left out.
    """
    names = ["id", "found", "redacted"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [find_spans(t or "") for t in texts]
            clean = [redact(t, s) if s else None for t, s in zip(texts, found)]
            spans = pa.array([[s._asdict() for s in row] for row in found], SPAN_TYPE)
            yield pa.RecordBatch.from_arrays([batch.column(0), spans, pa.array(clean, pa.string())], names)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    out = rows.mapInArrow(search, f"id {rows.schema['id'].dataType.simpleString()}, found {SPANS}, redacted string")
    return out.withColumnRenamed("id", id_column)


def redact_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns with personal data replaced in the texts; null texts stay null."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_column)
            texts = [None if t is None else redact(t, find_spans(t)) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)


def documents_with_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read(spark, tables, "documents"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(F.array_join(F.transform(of(*BASE_KINDS), place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("found", place), ",").alias("spans"),
    )
