"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust their score.

E-mail addresses, IP addresses, payment cards (Luhn) and international phone numbers are always reported once their
own check passes. IBANs (mod 97), national ids and secrets are weaker patterns: they are reported when their score,
raised by telling words just before them, reaches ``MIN_SCORE``.

Null and empty texts have no spans. Spans are code-point offsets with an exclusive end, ordered by kind and start;
spans of different kinds may overlap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "secret")
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
MIN_SCORE = 0.5
CONTEXT_CHARS = 40

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind keeps long runs of digits linear: a match can only begin where a run begins.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_SECRET = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{16,}+")

# Score of a confirmed span without context, and the words that raise it by 0.4 when they come just before.
_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.6, "phone": 0.6, "iban": 0.8, "national_id": 0.2, "secret": 0.2}
_CONTEXT = {
    "email": re.compile(r"mail|contact", re.I),
    "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|credit|visa|payment", re.I),
    "phone": re.compile(r"phone|call|tel|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|bank", re.I),
    "national_id": re.compile(r"ssn|social security|national id|tax id", re.I),
    "secret": re.compile(r"passw|secret|token|api.?key|credential", re.I),
}


def luhn(digits: str) -> bool:
    """Whether a string of digits passes the Luhn checksum."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an IBAN without spaces passes its mod-97 checksum."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Local part, @ and a dotted domain, found from each @ so that long words cost one look."""
    end, at = 0, text.find("@")
    while at >= 0:
        if domain := _DOMAIN.match(text, at + 1):
            start = at
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                end = domain.end()
                yield start, end
        at = text.find("@", max(at + 1, end))


def _matches(pattern: re.Pattern, confirmed, text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in pattern.finditer(text) if confirmed(m.group()))


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    return all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in text.split("."))


def _is_card(text: str) -> bool:
    return 13 <= len(digits := _digits(text)) <= 19 and luhn(digits)


def _is_secret(text: str) -> bool:
    return re.search("[0-9]", text) is not None and re.search("[A-Za-z]", text) is not None


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """All spans of one text as (kind, start, end, score)."""
    if not text:
        return []
    found = {"email": _emails(text)}
    if re.search("[0-9]", text):
        found |= {
            "ip": _matches(_IP, _is_ip, text),
            "card": _matches(_CARD, _is_card, text),
            "phone": _matches(_PHONE, lambda t: 9 <= len(_digits(t)) <= 15, text),
            "iban": _matches(_IBAN, lambda t: mod97(t.replace(" ", "")), text),
            "national_id": _matches(_NATIONAL_ID, lambda t: t[:3] not in ("000", "666") and t[0] != "9", text),
            "secret": _matches(_SECRET, _is_secret, text),
        }
    spans = []
    for kind, places in found.items():
        for start, end in places:
            near = _CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start)
            score = min(1.0, _SCORES[kind] + 0.4 * (near is not None))
            if kind in BASE_KINDS or score >= MIN_SCORE:
                spans.append((kind, start, end, score))
    return spans


def redact(text: str | None) -> str | None:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    spans = sorted((start, end, kind) for kind, start, end, _ in find_spans(text))
    if not spans:
        return text
    out, done, last = [], 0, 0
    for start, end, kind in spans:
        if start >= last:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = last = max(last, end)
    return "".join(out) + text[done:]


def personal_data(text: Column) -> Column:
    """Spans of a text column, of type ``SPANS``; never null."""

    @pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t)])

    return spans(text)


def redact_personal_data(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with the personal data of ``text_col`` replaced; rows and other columns stay as they are."""

    @pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(redact)

    return df.withColumn(text_col, redacted(F.col(f"`{text_col}`")))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document, counts of each checked kind, a digest of their places and all spans as text.

    ``base_sha256`` is the SHA-256 of the e-mail, IP, card and phone spans, written like ``spans``: kind:start:end,
    joined by commas.
    """

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = documents.select("doc_id", personal_data(F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        *(count(kind) for kind in BASE_KINDS),
        F.sha2(joined(F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )
