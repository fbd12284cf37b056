"""Personal data in texts: patterns propose spans, validators confirm them, and words
nearby adjust the score.

``email``, ``ip``, ``card`` and ``phone`` spans hold by their pattern and validator alone.
``iban``, ``secret`` and ``local_phone`` spans need a score of at least ``MIN_SCORE``, which
a passed checksum or a telling word before the span gives them. Positions count code
points, ends are exclusive. Null and empty texts have no spans.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

BASE_KINDS = ["email", "ip", "card", "phone"]
ADDED_KINDS = ["iban", "secret", "local_phone"]
MIN_SCORE = 0.5
#: Characters before a span in which telling words count.
CONTEXT_CHARS = 40

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number is entered at its first digit only: starting later in it can't match either, and
# trying would take quadratic time on long runs of digits.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b")
SECRET = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}(?![A-Za-z0-9_-])")
LOCAL_PHONE = re.compile(r"(?<![0-9+().-])(?:\([0-9]{2,4}\)\x20?|[0-9]{2,4}[\x20-])[0-9]{3,4}[\x20-][0-9]{3,4}(?![0-9-])")

#: Words that speak for a kind when they stand shortly before a span.
CONTEXT = {
    "email": re.compile(r"\b(e-?mail|contact|write|correo|courriel)\b", re.I),
    "ip": re.compile(r"\b(ip|address|host|server|adresse)\b", re.I),
    "card": re.compile(r"\b(card|visa|mastercard|credit|tarjeta|carte|karte)\b", re.I),
    "phone": re.compile(r"\b(phone|tel|call|mobile|fax|tel[eé]fono|t[eé]l[eé]phone|telefon)\b", re.I),
    "iban": re.compile(r"\b(iban|account|bank|cuenta|compte|konto)\b", re.I),
    "secret": re.compile(r"(token|secret|password|passwd|api[_-]?key)\W{0,6}$", re.I),
}
CONTEXT["local_phone"] = CONTEXT["phone"]
#: Score by pattern and validator; a telling word adds CONTEXT_BONUS.
SCORES = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "secret": 0.3, "local_phone": 0.3}
CONTEXT_BONUS = 0.2


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn_valid(digits: str) -> bool:
    """Whether a digit string passes the Luhn check."""
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def iban_valid(text: str) -> bool:
    """Whether an account number leaves 1 when divided by 97, as ISO 13616 asks."""
    compact = text.replace(" ", "")
    return 15 <= len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, found from each ``@`` outwards; an address never reaches back into
    the one before it."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL_PART.match(text, start - 1):
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", max(done, at + 1))


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that their validators confirm, kind by kind, from left to right."""
    yield from (("email", *span) for span in emails(text))
    for m in IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(number := digits(m[0])) <= 19 and luhn_valid(number):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 8 <= len(digits(m[0])) <= 15:
            yield "phone", *m.span()
    for m in IBAN.finditer(text):
        if iban_valid(m[0]):
            yield "iban", *m.span()
    for m in SECRET.finditer(text):
        if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]):
            yield "secret", *m.span()
    for m in LOCAL_PHONE.finditer(text):
        if 8 <= len(digits(m[0])) <= 12:
            yield "local_phone", *m.span()


def find_spans(text: str | None) -> list[Span]:
    """All spans of a text with their scores, kind by kind."""
    spans = []
    for kind, start, end in proposals(text or ""):
        near = CONTEXT[kind].search(text[max(0, start - CONTEXT_CHARS):start])
        score = round(SCORES[kind] + (CONTEXT_BONUS if near else 0), 2)
        if kind in BASE_KINDS or score >= MIN_SCORE:
            spans.append(Span(kind, start, end, score))
    return spans


def spans_column(text: Column) -> Column:
    """``array<struct<kind, start, end, score>>`` with the personal data in each text."""
    fields = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    @arrow_udf("array<struct<kind:string,start:int,end:int,score:double>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array(([s._asdict() for s in find_spans(t.as_py())] for t in texts), pa.list_(fields))

    return spans.asNondeterministic()(text)  # else Spark may run it once per use


def redact(text: str | None) -> str | None:
    """The text with every span replaced by its kind in angle brackets; of spans that
    overlap, the one that starts first (the longest, if several do) names the whole."""
    if not text:
        return text
    out, done = [], 0
    for span in sorted(find_spans(text), key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            out += [text[done:span.start], f"<{span.kind.upper()}>"]
        done = max(done, span.end)
    return "".join([*out, text[done:]])


def redacted_column(text: Column) -> Column:
    """Each text with its personal data replaced; null stays null."""

    @arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array((redact(t.as_py()) for t in texts), pa.string())

    return redacted(text)


def span_list(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of the spans of ``kinds``, comma-joined in the order that
    :func:`find_spans` gives them: by kind, then by start."""
    kept = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
