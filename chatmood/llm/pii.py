"""Personal data: patterns propose spans, checksums confirm them, context adjusts the score.

Five kinds are proposed by pattern: e-mail addresses, IPv4 addresses,
payment cards, international phone numbers and bank accounts (IBAN). Social
security numbers and secrets such as API keys have no checksum and therefore
count only beside a word that names them. Spans are in code points, end exclusive.

A null or empty text has no spans. Every pattern runs in linear time, so one
very long run of digits or letters does not stall a task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret")
SPANS_TYPE = ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer")
                       .add("score", "double"))

LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9])")
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

SECRET = re.compile(r"[A-Za-z0-9_/+=-]{20,}+")
LONGEST_SECRET = 200
# Length of a bank account number (IBAN) by country, as ISO 13616 registers it.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21,
    "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27,
    "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27,
    "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25,
    "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TL": 23,
    "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}
ACCOUNTS = {n: re.compile(rf"(?: ?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])") for n in set(IBAN_LENGTHS.values())}

# Words within CONTEXT_CHARS of a span that speak for or against its kind.
CONTEXT_CHARS = 40
SUPPORTING = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "server", "host"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile"),
    "iban": ("iban", "account", "bank", "transfer"),
    "ssn": ("ssn", "social", "security"),
    "secret": ("key", "token", "secret", "password", "credential"),
}
OPPOSING = ("version", "release", "isbn", "example", "serial")
# A confirmed span starts at its kind's score; a context word moves it by CONTEXT_STEP.
START_SCORE = {"email": 0.8, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.4, "secret": 0.4}
CONTEXT_STEP = 0.15
ACCEPT = 0.5
# Kinds whose pattern and checksum alone decide; context changes only their score.
ALWAYS_KEPT = ("email", "ip", "card", "phone")


def passes_luhn(digits: str) -> bool:
    """Luhn check of a string of ASCII digits."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def passes_mod97(account: str) -> bool:
    """ISO 7064 mod-97 check of a bank account number without spaces."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def is_octet(digits: str) -> bool:
    value = digits.lstrip("0") or "0"
    return len(value) <= 3 and int(value) <= 255


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost e-mail addresses: each ``@`` looks back over the name before it."""
    end = 0
    at = text.find("@")
    while at >= 0:
        name = text[end:at]
        start = end + len(name.rstrip(LOCAL_CHARS))
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
            end = domain.end()
        else:
            end = at + 1
        at = text.find("@", end)


def confirmed_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose pattern matches and whose values or checksum hold."""
    for start, end in email_spans(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(map(is_octet, m[0].split("."))):
            yield "ip", m.start(), m.end()
    for m in DIGIT_RUN.finditer(text):
        if 13 <= m.end() - m.start() <= 37:
            digits = only_digits(m[0])
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                yield "card", m.start(), m.end()
    for m in PHONE.finditer(text):
        if 9 <= len(only_digits(m[0])) <= 15:
            yield "phone", m.start(), m.end()
    for m in IBAN.finditer(text):
        rest = ACCOUNTS[IBAN_LENGTHS[m[1]]].match(text, m.end()) if m[1] in IBAN_LENGTHS else None
        if rest and passes_mod97((m[0] + rest[0]).replace(" ", "")):
            yield "iban", m.start(), rest.end()
    for m in SSN.finditer(text):
        yield "ssn", m.start(), m.end()
    for m in SECRET.finditer(text):
        if len(m[0]) <= LONGEST_SECRET and re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]):
            yield "secret", m.start(), m.end()


def context_score(text: str, kind: str, start: int, end: int) -> float:
    """A span's score after the words around it have spoken."""
    around = (text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]).lower()
    words = set(re.findall(r"[a-z]+", around))
    score = START_SCORE[kind]
    score += CONTEXT_STEP * any(w in words for w in SUPPORTING[kind])
    score -= CONTEXT_STEP * any(w in words for w in OPPOSING)
    return min(1.0, max(0.0, round(score, 4)))


def find_spans(text: str | None) -> list[dict]:
    """All accepted spans of one text, ordered by kind (as in KINDS), then start."""
    found = []
    for kind, start, end in confirmed_spans(text or ""):
        score = context_score(text, kind, start, end)
        if kind in ALWAYS_KEPT or score >= ACCEPT:
            found.append({"kind": kind, "start": start, "end": end, "score": score})
    return found


@F.pandas_udf(SPANS_TYPE)
def personal_data(texts: pd.Series) -> pd.Series:
    """Column of accepted spans per text."""
    return texts.map(find_spans, na_action=None)


def joined_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: str | None, spans: list[dict]) -> str | None:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first, then the longest, counts."""
    if text is None or len(spans) == 0:
        return text
    parts, end = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= end:
            parts += [text[end:s["start"]], f"[{s['kind'].upper()}]"]
        elif s["end"] <= end:
            continue
        end = max(end, s["end"])
    return "".join([*parts, text[end:]])


@F.pandas_udf(StringType())
def mask_personal_data(texts: pd.Series) -> pd.Series:
    """Column of texts with their personal data masked."""
    return texts.map(lambda t: masked(t, find_spans(t)), na_action="ignore")


def mask_documents(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """Documents with personal data masked in ``text``; ``length`` follows the new text.

    All rows and columns stay. A null text stays null.
    """
    out = docs.withColumn(text, mask_personal_data(F.col(text)))
    if length in docs.columns:
        out = out.withColumn(length, F.length(text).cast(docs.schema[length].dataType))
    return out
