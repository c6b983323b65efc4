"""Personal data in texts: spans proposed by patterns, confirmed by checksums, scored by their context.

Kinds: e-mail addresses, IPv4 addresses, payment cards (Luhn), phone numbers
with a country code, bank account numbers (IBAN, mod 97), ids of cloud access
keys, and secrets such as passwords and tokens. Each kind's spans
are its pattern's leftmost matches that don't overlap. For the base kinds, a
match that fails the kind's check is dropped and its text isn't tried again.
Account numbers end where their country's length says, so words and amounts
after them don't matter, and the text of a failed match is searched further.
A span's score starts at its kind's confidence and rises when a word that goes
with the kind stands close before it. Only spans with a score of at least
LEAST_SCORE count: letters mixed with digits are a secret after a word such as
"password", and an ordinary name elsewhere.

Offsets count code points, the end is exclusive. Null text has no spans. Every
pattern works in time proportional to the text, also on very long runs.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "access_key", "secret")
#: Kinds found by a pattern and a fixed check alone.
BASE_KINDS = KINDS[:4]
#: Score of a confirmed span without context, by kind.
CONFIDENCE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "access_key": 0.9, "secret": 0.45}
LEAST_SCORE = 0.5
#: Added when one of the kind's words stands within CONTEXT_CHARS before the span.
CONTEXT_BONUS, CONTEXT_CHARS = 0.1, 40
CONTEXT = {
    "email": re.compile(r"\b(e-?mail|mail|contact|write|correo|courriel)\b", re.I),
    "ip": re.compile(r"\b(ip|address|host|server|login)\b", re.I),
    "card": re.compile(r"\b(card|visa|mastercard|credit|debit|tarjeta|carte|karte)\b", re.I),
    "phone": re.compile(r"\b(phone|call|tel|mobile|fax|tel[eé]fono|telefon)\b", re.I),
    "iban": re.compile(r"\b(iban|account|bank|konto|cuenta|compte)\b", re.I),
    "access_key": re.compile(r"\b(aws|access|key)\b", re.I),
    # Right before the value, with no more than a sign of assignment and a quotation mark between.
    "secret": re.compile(r"(password|passwd|pwd|passphrase|token|secret|credential|key)[\s:=\"'`]{0,6}\Z", re.I),
}

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can only start where a run of digits starts: a later start has the same continuation.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
#: Characters of an account number without spaces, by country.
_IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
_ACCESS_KEY = re.compile(r"(?<![A-Za-z0-9])A[KS]IA[0-9A-Z]{16}(?![A-Za-z0-9])")
#: A value of letters and digits.
_SECRET = re.compile(r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{8,}+=*+")
_NOT_DIGIT = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn_valid(digits: str) -> bool:
    """Whether the digits pass the Luhn checksum of payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return total % 10 == 0


def mod97_valid(account: str) -> bool:
    """Whether a bank account number without spaces passes the ISO 7064 check (remainder 1)."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost address at each ``@``: the run of address characters before it and the domain after it."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def matches(pattern: re.Pattern, confirmed: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text) if confirmed(m.group()))


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost bank account numbers. The pattern also takes capitals and digits after a number, so each of its groups may be the last."""
    found = _IBAN.search(text)
    while found:
        start, groups = found.start(), found.group().split(" ")
        length = _IBAN_LENGTHS.get(groups[0][:2])
        for last in range(len(groups), 0, -1):  # longest first, for countries without a known length
            bare = "".join(groups[:last])
            if (len(bare) == length if length else 15 <= len(bare) <= 34) and mod97_valid(bare):
                end = start + len(" ".join(groups[:last]))
                yield start, end
                break
        else:
            end = start + 1
        found = _IBAN.search(text, end)


def _ip_parts(found: str) -> bool:
    return all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in found.split("."))


def _card_digits(found: str) -> bool:
    digits = _NOT_DIGIT.sub("", found)
    return 13 <= len(digits) <= 19 and luhn_valid(digits)


FINDERS: dict[str, Callable[[str], Iterator[tuple[int, int]]]] = {
    "email": emails,
    "ip": matches(_IP, _ip_parts),
    "card": matches(_CARD, _card_digits),
    "phone": matches(_PHONE, lambda found: 9 <= len(_NOT_DIGIT.sub("", found)) <= 15),
    "iban": accounts,
    "access_key": matches(_ACCESS_KEY, bool),
    "secret": matches(_SECRET, bool),
}


def find_spans(text: str | None) -> list[Span]:
    """All confirmed spans of a text, by kind in the order of KINDS and then by start."""
    out = []
    for kind in KINDS if text else ():
        for start, end in FINDERS[kind](text):
            near = CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start)
            out.append(Span(kind, start, end, min(1.0, CONFIDENCE[kind] + CONTEXT_BONUS * bool(near))))
    return [span for span in out if span.score >= LEAST_SCORE]


def redact(text: str, spans: list[Span], least_score: float = 0.0) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, done = [], 0
    for span in sorted((s for s in spans if s.score >= least_score), key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            out += [text[done : span.start], f"<{span.kind}>"]
        done = max(done, span.end)
    return "".join([*out, text[done:]])


def spans_text(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


SPAN_TYPE = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def with_personal_data(df: DataFrame, text: str = "text", spans: str = "personal_data",
                       redacted: str | None = None) -> DataFrame:
    """Add the personal-data spans of a text column and, if named, the text without them.

    ``redacted`` may be the text column's own name, which then holds the redacted
    text. Other existing columns of the new names are replaced. Null text has an
    empty list of spans and stays null.
    """
    source = df.withColumn("_searched_text", F.col(text)).drop(spans, *([redacted] if redacted else []))
    source = source.select(*[c for c in source.columns if c != "_searched_text"], "_searched_text")
    schema = T.StructType([*source.schema.fields[:-1], T.StructField(spans, SPAN_TYPE),
                           *([T.StructField(redacted, T.StringType())] if redacted else [])])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, clean = [], []
            for value in batch.column(batch.num_columns - 1):
                whole = value.as_py()
                found.append(own := find_spans(whole))
                clean.append(redact(whole, own) if redacted and own else whole if redacted else None)
            columns = [*batch.columns[:-1], pa.array([[s._asdict() for s in own] for own in found], _ARROW_SPANS)]
            columns += [pa.array(clean, pa.string())] if redacted else []
            yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    return source.mapInArrow(search, schema).select(*[c for c in df.columns if c.lower() not in (spans.lower(), (redacted or spans).lower())], spans,
                                                    *([redacted] if redacted else []))


def count_of(spans: str, kind: str):
    """Number of spans of a kind, as a column expression."""
    return F.size(F.filter(F.col(spans), lambda s: s["kind"] == kind)).cast("long")


def base_digest(spans: str):
    """SHA-256 over the listed spans of the base kinds, as a column expression."""
    base = F.filter(F.col(spans), lambda s: s["kind"].isin(*BASE_KINDS))
    return F.sha2(joined_spans(base), 256)


def joined_spans(spans):
    """Column form of ``spans_text`` for an array of spans."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
