"""Personal data: patterns propose spans, checks confirm them, context scores them.

Emails, IP addresses, payment cards and phone numbers are found by pattern and
arithmetic alone: parts up to 255, digit counts and Luhn's checksum.  Further
kinds need more evidence.  Bank accounts (IBAN) must pass the mod-97 check;
identity numbers and access secrets have no checksum, so they count only with
a telling word close by.  Every span carries a score: what its checks are
worth, raised by context words of its kind within ``CONTEXT`` characters.

Rows are handled one at a time inside Arrow batches, without a shuffle, in
time linear in the text.  Offsets count code points, the end is exclusive.

Defined results: a null text counts as empty; spans of different kinds may
overlap in a report, and redaction then masks their union under the kind that
starts first; repeated rows get equal results; other columns stay as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "identity", "secret")
CONTEXT = 40
MIN_SCORE = 0.5

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit run that fails at its start fails at every later digit too, so a look-behind saves retries.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN_START = re.compile(r"\b[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
#: Countries by the length of their account numbers.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
IBANS = {
    country: re.compile(rf"[A-Z0-9]{{4}}(?: ?[A-Z0-9]){{{length - 4}}}\b")
    for length, countries in IBAN_LENGTHS.items()
    for country in countries.split()
}
#: For countries without a known length, the longest run counts.
ANY_IBAN = re.compile(r"[A-Z0-9]{4}(?: ?[A-Z0-9]){11,30}\b")
IDENTITY = re.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b")
# Whole runs of any length; the look-behind saves retries inside a run.
SECRET = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}")
DIGIT = re.compile(r"[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")

#: Score of a confirmed span without context, by kind.
WORTH = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "identity": 0.3, "secret": 0.3}
#: Words that make a kind more likely when they stand close by.
TELLING = {
    "email": re.compile(r"mail|contact", re.I),
    "ip": re.compile(r"\bip\b|address|server|host", re.I),
    "card": re.compile(r"card|visa|credit|payment", re.I),
    "phone": re.compile(r"phone|call|tel|mobile", re.I),
    "iban": re.compile(r"iban|bank|account", re.I),
    "identity": re.compile(r"ssn|social|security|identity|passport", re.I),
    "secret": re.compile(r"token|secret|password|passwd|api.?key|private.?key", re.I),
}

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Luhn's checksum of a digit string."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """The ISO 7064 check of an IBAN without spaces."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def ibans(text: str) -> Iterator[Span]:
    """Account numbers, each cut to its country's length, as other words may follow after a space."""
    start = IBAN_START.search(text)
    while start:
        found = IBANS.get(start[0][:2], ANY_IBAN).match(text, start.start())
        confirmed = found and mod97(found[0].replace(" ", ""))
        if confirmed:
            yield *found.span(), "iban"
        start = IBAN_START.search(text, found.end() if confirmed else start.end())


def emails(text: str) -> Iterator[Span]:
    """Addresses around each ``@``, found from the sign outwards to stay linear."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done, "email"
        at = text.find("@", done)


def base_spans(text: str) -> list[Span]:
    """Confirmed emails, IP addresses, cards and phone numbers, by start and kind."""
    found = list(emails(text))
    if "." in text:
        found += [
            (*m.span(), "ip")
            for m in IP.finditer(text)
            if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split(".")))
        ]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
    if "+" in text:
        found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found, key=order)


def order(span: Span) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


def score(text: str, span: Span) -> float:
    """Worth of the span's checks, raised by 0.3 when a telling word is close."""
    start, end, kind = span
    near = text[max(0, start - CONTEXT) : start] + " " + text[end : end + CONTEXT]
    return WORTH[kind] + 0.3 * bool(TELLING[kind].search(near))


def added_spans(text: str) -> list[Span]:
    """Bank accounts, identity numbers and secrets with enough evidence."""
    proposed = list(ibans(text))
    proposed += [(*m.span(), "identity") for m in IDENTITY.finditer(text)]
    if TELLING["secret"].search(text):
        proposed += [
            (*m.span(), "secret")
            for m in SECRET.finditer(text)
            if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])
        ]
    return [span for span in proposed if score(text, span) >= MIN_SCORE]


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The base spans, and all spans."""
    if "@" not in text and not DIGIT.search(text):  # every other kind holds a digit
        return [], []
    base = base_spans(text)
    return base, sorted(base + added_spans(text), key=order)


SPANS = "array<struct<start:int,end:int,kind:string,score:double>>"


def told(text: str, spans: list[Span]) -> list[dict]:
    return [{"start": s[0], "end": s[1], "kind": s[2], "score": score(text, s)} for s in spans]


def find(text: Column) -> Column:
    """Base spans (``base``) and all spans (``spans``) of a text column."""

    @F.arrow_udf(f"struct<base:{SPANS},spans:{SPANS}>")
    def scan(texts: pa.Array) -> pa.Array:
        found = []
        for value in texts:
            content = value.as_py() or ""
            base, spans = all_spans(content)
            found.append({"base": told(content, base), "spans": told(content, spans)})
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("score", pa.float64())])
        return pa.array(found, pa.struct([("base", pa.list_(span)), ("spans", pa.list_(span))]))

    return scan(text)


def mask(text: str | None) -> str | None:
    """``text`` with each found span replaced by its kind in angle brackets."""
    if not text:
        return text
    parts, done, last = [], 0, 0
    for start, end, kind in all_spans(text)[1]:
        if start >= last:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = last = max(last, end)
    return "".join([*parts, text[done:]])


def redact(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with personal data masked in ``text`` and all other columns as they came."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([mask(value.as_py()) for value in texts], pa.string())

    return documents.withColumn(text, masked(F.col(f"`{text}`")))
