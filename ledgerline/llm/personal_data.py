"""Personal data in texts: patterns propose spans, checks confirm them, and
words nearby adjust a score.

E-mail addresses, IP addresses, payment cards (Luhn) and phone numbers with a
country code count wherever they match.  The other kinds start from a score
that depends on how telling their form is; a context word shortly before the
span raises it, and spans below the threshold are dropped:

* ``iban``: account numbers that pass the mod-97 check,
* ``national_id``: nine digits as 3-2-4, which need a context word,
* ``local_phone``: numbers without a country code, which need a context word,
* ``credential``: long tokens and keys, which need a context word.

Offsets count code points, the end is exclusive.  Nulls count as empty texts
and give no spans; repeated rows get equal ones, an empty table none.  All patterns take time in proportion to the text.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "local_phone", "credential")
LEAST_SCORE = 0.6
CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.4
SHORTEST_ACCOUNT = 12

# A run that no pattern can start in is consumed at once, which keeps the scan linear.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


class Proposal(NamedTuple):
    """A further kind: its pattern, score without context, and context words."""

    kind: str
    pattern: re.Pattern
    score: float
    context: re.Pattern


_PROPOSALS = (
    Proposal("iban", re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b"), 0.7,
             re.compile(r"iban|account|konto|compte|cuenta", re.I)),
    Proposal("national_id", re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), 0.4,
             re.compile(r"ssn|social security|national id|tax id", re.I)),
    Proposal("local_phone", re.compile(r"(?<![0-9+(])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])"), 0.4,
             re.compile(r"phone|call|tel\b|mobile|fax|telefon|téléphone|teléfono", re.I)),
    Proposal("credential", re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{16,}+"), 0.3,
             re.compile(r"(?:token|secret|password|passwd|api.?key|access.?key)\W{1,6}$", re.I)),
)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Whether an international account number leaves 1 modulo 97."""
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def account_spans(text: str, pattern: re.Pattern) -> Iterator[tuple[int, int]]:
    """Account numbers that pass the mod-97 check.  A match may go on into the
    words after the number, so its shorter ends at a space are tried too."""
    at = 0
    while m := pattern.search(text, at):
        end = m.end()
        while end - m.start() >= SHORTEST_ACCOUNT and not passes_mod97(text[m.start() : end]):
            end = text.rfind(" ", m.start(), end)
        found = end - m.start() >= SHORTEST_ACCOUNT
        if found:
            yield m.start(), end
        at = end if found else m.start() + 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[tuple[str, int, int, float]]:
    """E-mail and IP addresses, cards and phone numbers, by kind and place."""
    found = []
    if "@" in text:
        found += [("email", m.start(), m.end(), 1.0) for m in _EMAIL.finditer(text) if m[1]]
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text) if text.count(".") > 2 else ():
        if m[1] and all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m[0].split(".")):
            found.append(("ip", m.start(), m.end(), 1.0))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", m.start(), m.end(), 1.0))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_digits(m[0])) <= 15:
            found.append(("phone", m.start(), m.end(), 1.0))
    return found


def personal_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """All spans of a text as (kind, start, end, score), ordered by kind and
    start.  Further kinds never overlap the first four or each other."""
    if not text:
        return []
    found = base_spans(text)
    if not _DIGIT.search(text):
        return found
    taken: list[tuple[int, int]] = []  # in order and apart, so one neighbour tells of an overlap
    for start, end in sorted(span[1:3] for span in found):
        if taken and start < taken[-1][1]:
            taken[-1] = (taken[-1][0], max(end, taken[-1][1]))
        else:
            taken.append((start, end))
    for kind, pattern, score, context in _PROPOSALS:
        for begin, stop in account_spans(text, pattern) if kind == "iban" else (m.span() for m in pattern.finditer(text)):
            if kind == "credential" and not _DIGIT.search(text, begin, stop):
                continue
            total = score + CONTEXT_GAIN * bool(context.search(text[max(0, begin - CONTEXT_CHARS) : begin]))
            before = bisect_left(taken, (stop,)) - 1
            if total >= LEAST_SCORE and (before < 0 or taken[before][1] <= begin):
                found.append((kind, begin, stop, min(total, 1.0)))
                insort(taken, (begin, stop))
    return found


def masked(text: str | None) -> str | None:
    """The text with each span replaced by its kind, such as ``<EMAIL>``."""
    if not text:
        return text
    parts, done = [], 0
    for kind, start, end, _ in sorted(personal_spans(text), key=lambda s: s[1:]):
        if end > done:
            parts += [text[done:start], f"<{kind.upper()}>"] if start >= done else []
            done = end
    return "".join([*parts, text[done:]])


_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
)


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of every document: (doc_id, spans array<struct<kind, start, end, score>>)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [f.name for f in _SPANS.value_type]
        for batch in batches:
            spans = [[dict(zip(fields, s)) for s in personal_spans(t.as_py())] for t in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": pa.array(spans, _SPANS)})

    kind = documents.schema[id_col].dataType.simpleString()
    rows = documents.selectExpr(f"`{id_col}` AS doc_id", f"`{text_col}` AS text")
    return rows.mapInArrow(search, f"doc_id {kind}, spans array<struct<kind: string, start: int, end: int, score: double>>")


def mask_personal_data(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with personal data masked in the text column."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = pa.array([masked(t.as_py()) for t in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return documents.mapInArrow(replace, documents.schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )
