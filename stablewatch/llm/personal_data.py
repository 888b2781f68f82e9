"""Personal data in texts, also where it is written in disguise.

Detectors for e-mail addresses, IP addresses, card and phone numbers run over
the text as it is. Texts that hold look-alike letters, spelled-out digits or
words such as ``(at)`` and ``dot`` are also rewritten to plain characters. The
rewriting keeps, for every character it makes, the place that it came from, so
what the detectors find there is reported as a span of the original text.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match that fails at the first digit of a run also fails at all others.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(
    zip(
        "аеорсухіѕјԁһкмтАВЕКМНОРСТХІЅЈοαρνικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
        "aeopcyxisjdhkmtABEKMHOPCTXISJoapvikABEZHIKMNOPTYX",
    )
)

_DIGIT = "|".join(DIGIT_WORDS)
_END = r"(?:com|org|net|edu|gov|info|io|co|uk|de|fr|es|eu)\b"
# What the rewriting replaces: bracketed at and dot; bare ones only where they
# spell an address to its end; spelled digits in a row or behind a dot.
DISGUISE = re.compile(
    r"(?P<at>\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*)"
    r"|(?P<dot>\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*)"
    rf"|(?P<bare_at>(?<=\w)\s+at\s+(?=[\w-]+(?:(?:\s+dot\s+|\.)[\w-]+){{0,3}}?(?:\s+dot\s+|\.){_END}))"
    rf"|(?P<bare_dot>(?<=\w)\s+dot\s+(?=(?:[\w-]+(?:\s+dot\s+|\.)){{0,3}}{_END}|(?:{_DIGIT}|[0-9])))"
    rf"|(?P<digits>\b(?:plus[\s-]+)?(?:{_DIGIT})(?:[\s,-]+(?:{_DIGIT}))+\b|(?<=\bdot )(?:{_DIGIT})\b)"
    r"|(?P<other>[^\x00-\x7F])",
    re.IGNORECASE,
)


def plain_character(c: str) -> str:
    """The ASCII character that ``c`` looks like or stands for, else ``c``."""
    if c in LOOK_ALIKES:
        return LOOK_ALIKES[c]
    digit = unicodedata.digit(c, None)
    if digit is not None:
        return str(digit)
    wide = unicodedata.normalize("NFKC", c)
    return wide if len(wide) == 1 and wide.isascii() else c


# What every text that the rewriting changes holds. Of the characters up to
# U+00FF few stand for others, among them the no-break space.
_LATIN = "".join(c for c in map(chr, range(128, 256)) if plain_character(c) != c)
HINT = re.compile(
    rf"[^\x00-\xFF]|[{_LATIN}]|\b(?:at|dot)\b|[\[({{<]\s*[@.]\s*[\])}}>]|\b(?:{_DIGIT})[\s,-]+(?:{_DIGIT})\b", re.IGNORECASE
)


def rewritten(text: str) -> tuple[str, list[int], list[int]]:
    """``text`` in plain characters, and where each of them starts and ends in
    ``text``."""
    out: list[str] = []
    starts: list[int] = []
    ends: list[int] = []

    def put(new: str, start: int, end: int) -> None:
        out.append(new)
        starts.append(start)
        ends.append(end)

    def keep(start: int, end: int) -> None:
        out.extend(text[start:end])
        starts.extend(range(start, end))
        ends.extend(range(start + 1, end + 1))

    done = 0
    for m in DISGUISE.finditer(text):
        keep(done, m.start())
        done = m.end()
        if m.lastgroup in ("at", "bare_at"):
            put("@", m.start(), m.end())
        elif m.lastgroup in ("dot", "bare_dot"):
            put(".", m.start(), m.end())
        elif m.lastgroup == "other":
            put(plain_character(m.group()), m.start(), m.end())
        else:
            for word in re.finditer(r"[A-Za-z]+", m.group()):
                put(DIGIT_WORDS.get(word.group().lower(), "+"), m.start() + word.start(), m.start() + word.end())
    keep(done, len(text))
    return "".join(out), starts, ends


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """Kind (by its place in ``KINDS``), start and end of all plain identifiers."""
    found = []
    if "@" in text:
        done = 0
        for m in DOMAIN.finditer(text):
            start = m.start()
            while start > done and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < m.start():
                found.append((0, start, m.end()))
                done = m.end()
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
            found.append((1, m.start(), m.end()))
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m.group()) if m.end() - m.start() < 40 else ""
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, m.start(), m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(re.sub("[^0-9]", "", m.group())) <= 15:
                found.append((3, m.start(), m.end()))
    return found


def disguised(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that only show once ``text`` is rewritten, as its spans.
    Those that touch a plain one of the same kind are not new."""
    if not HINT.search(text):
        return []
    new, starts, ends = rewritten(text)
    found = [(kind, starts[a], ends[b - 1]) for kind, a, b in identifiers(new)]
    # Plain spans of one kind come in order and apart, so only the first that ends behind a new one's start can touch it.
    known = [[(a, b) for k, a, b in plain if k == kind] for kind in range(len(KINDS))]

    def touches(kind: int, start: int, end: int) -> bool:
        i = bisect_right(known[kind], start, key=lambda span: span[1])
        return i < len(known[kind]) and known[kind][i][0] < end

    return [span for span in found if not touches(*span)]


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``id_col``, and ``plain`` and
    ``disguised``, arrays of spans with kind, start and end.

    Places count code points, ends are exclusive, and spans are sorted. NULL
    and empty texts have none; other columns are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain, added = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                base = identifiers(text)
                for spans, out in ((base, plain), (disguised(text, base), added)):
                    out.append([{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(spans)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(plain, pa.list_(span)), pa.array(added, pa.list_(span))], names=[id_col, "plain", "disguised"]
            )

    spans = "array<struct<kind:string,start:long,end:long>>"
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(searched, f"`{id_col}` {kind}, plain {spans}, disguised {spans}")


def span_list(spans) -> F.Column:
    """Spans as text, ``kind:start:end`` with commas, by kind and then start."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    order = F.array_sort(F.transform(spans, lambda s: F.struct(rank(s), s["start"], s["end"], s["kind"].alias("kind"))))
    return F.array_join(F.transform(order, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
