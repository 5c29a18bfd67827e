"""Find personal data in texts, disguised or not, and say where it stands.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found in
the text as it is. A second pass reads a normalised copy: look-alike, full-width and
mathematical letters become ASCII, invisible characters go, spelled digits become
digits, and "at" and "dot" between parts of an address become signs, as do their
HTML codes. What it finds is mapped back to the characters of the source. Copies
without any disguise are not made.

Spans are in code points, with the end exclusive.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No address starts within a run of digits: what follows is the same for the whole run.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Circled letters, and the letters and digits of mathematical alphabets.
STYLED = [*range(0x24B6, 0x24EA), *range(0x1D400, 0x1D800)]
# Look-alikes of Latin letters, each above the letter that it is taken for.
LOOKALIKES = str.maketrans(
    "аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅοαινρτυκΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aeopcyxijsdhqwABEKMHOPCTXIJSoaivptukABEZHIKMNOPTYX",
) | {0xFF01 + i: 0x21 + i for i in range(94)} | {i: c for i in STYLED if (c := unicodedata.normalize("NFKC", chr(i))).isascii()}
# Zero-width characters, the byte order mark and the soft hyphen.
INVISIBLE = "\u200b\u200c\u200d\u2060\ufeff\u00ad"
DIGITS = {word: str(i) for i, word in enumerate("zero one two three four five six seven eight nine".split())}
_DIGIT = "(?:" + "|".join(DIGITS) + ")"
_DOT = r"(?:\.|\s?[\[({<]\s?dot\s?[\])}>]\s?|\sdot\s)"
# "look_at_this.py" is no address, so a whole domain after "_at_" must end in one of these.
_ENDING = "(?:com|org|net|edu|gov|info)"
DISGUISE = re.compile(
    rf"(?P<at>\s?[\[({{<]\s?at\s?[\])}}>]\s?|(?<=\S)\sat\s(?=[\w-]+\s?[\[({{<]?\s?dot\b)|&(?:\#64|\#x40|commat);"
    rf"|(?<=[a-z0-9])_at_(?=[a-z0-9-]+_dot_|(?:[a-z0-9-]+\.)+{_ENDING}\b))"
    rf"|(?P<dot>\s?[\[({{<]\s?dot\s?[\])}}>]\s?|(?<=\w)\sdot\s(?=\w)|&(?:\#46|\#x2e|period);|(?<=[a-z0-9])_dot_(?=[a-z0-9]))"
    rf"|(?P<bare>(?<=\S)\s(?:at|@)\s(?=(?:[a-z0-9-]+{_DOT})+[a-z]{{2,}}\b))"
    rf"|(?P<digits>\b(?:plus[ -])?{_DIGIT}(?:[ -]{_DIGIT})+\b)"
    rf"|(?P<invisible>[{INVISIBLE}]+)",
    re.IGNORECASE,
)
MAYBE_DISGUISED = re.compile(
    rf"[\[({{<\s](?:\s?(?:at|dot)\s?[\])}}>]|dot\s|(?:at|@)\s[a-z0-9-]+\.[a-z0-9])|\b{_DIGIT}[ -]{_DIGIT}\b"
    r"|_(?:at|dot)_|&(?:\#64|\#x40|commat|\#46|\#x2e|period);",
    re.IGNORECASE,
)
# Words before a mailbox name, and words that are none though they stand before "at" and a domain.
CONTACT = frozenset("mail email e-mail mailto contact write reach ask address reply send sent from cc".split())
NO_MAILBOX = frozenset(
    "a all and are available be details e.g found go her here hosted him i.e is it look looked looking looks me more now online or"
    " page read see site start that them there this up us visit was web website you".split()
)
FOREIGN = re.compile(f"[Ͱ-ԯ！-～Ⓐ-ⓩ\U0001d400-\U0001d7ff{INVISIBLE}]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, DOMAIN.match(text, at + 1)
        while domain and start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _is_ip(found: str) -> bool:
    parts = [part.lstrip("0") for part in found.split(".")]
    return all(len(part) < 3 or len(part) == 3 and part <= "255" for part in parts)


def _is_card(found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    if not 12 <= len(digits) <= 19:
        return False
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of the personal data that stands undisguised."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    for kind, (pattern, valid) in enumerate(((IP, _is_ip), (CARD, _is_card), (PHONE, _is_phone)), 1):
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(m[0])]
    return sorted(spans)


def _ends_in_mailbox(words: list[str]) -> bool:
    """Whether the last word of a line before a bare "at" is a mailbox name rather than prose such as "look at example.com".

    It is one if it has a digit, dot or underscore inside, follows a word such as "mail" or
    "write to", or begins the line in lower case.
    """
    *before, name = words
    name = name.lstrip("<([\"':")
    if not name or not LOCAL_PART.issuperset(name) or not name[0].isalpha() or name.lower().strip(".") in NO_MAILBOX:
        return False
    if any(c.isdigit() or c in "._" for c in name[:-1]) or name[-1].isdigit():
        return True
    before = [word.strip("<([\"',:;.").lower() for word in before[-6:]]
    if not before:
        return name.islower()
    return before[-1] in CONTACT or before[-1] == "to" and not CONTACT.isdisjoint(before)


def normalise(text: str) -> tuple[str, list[int], list[int]]:
    """The text without disguises, and where its parts start in it and in the source."""
    parts, places, sources, length, done = [], [0], [0], 0, 0

    def keep(part: str, source: int) -> None:
        nonlocal length
        places.append(length)
        sources.append(source)
        parts.append(part)
        length += len(part)

    text = text.translate(LOOKALIKES)
    # The last words of the line, as far as it has been read for a bare "at".
    words, read = [], 0
    for found in DISGUISE.finditer(text):
        if found["bare"]:
            *earlier, line = text[read : found.start()].rsplit("\n", 1)
            words, read = [*([] if earlier else words), *line.split()][-8:], found.start()
            if not _ends_in_mailbox(words):
                continue
        keep(text[done : found.start()], done)
        if found["digits"]:
            for word in re.finditer(r"[a-z]+", found[0], re.IGNORECASE):
                keep(DIGITS.get(word[0].lower(), "+"), found.start() + word.start())
        elif not found["invisible"]:
            keep("@" if found["at"] or found["bare"] else ".", found.start())
        done = found.end()
    keep(text[done:], done)
    return "".join(parts), places, sources


def disguised_spans(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans that only the normalised text shows, at their places in ``text``."""
    if not (MAYBE_DISGUISED.search(text) or not text.isascii() and FOREIGN.search(text)):
        return []
    normal, places, sources = normalise(text)

    def source(place: int) -> int:
        part = bisect_right(places, place) - 1
        return sources[part] + place - places[part]

    found = []
    for start, kind, end in plain_spans(normal):
        # The last character may stand for several, which reach to the next part.
        part = bisect_right(places, end - 1)
        last = source(end - 1) + 1
        if part < len(places) and places[part] == end:
            last = max(last, sources[part])
        first = source(start)
        while last > first and (text[last - 1].isspace() or text[last - 1] in INVISIBLE):
            last -= 1
        if not any(k == kind and s <= first and last <= e for s, k, e in plain):
            found.append((first, kind, last))
    return found


def find_spans(text: str) -> list[dict]:
    plain = plain_spans(text)
    spans = [(*span, True) for span in plain] + [(*span, False) for span in disguised_spans(text, plain)]
    return [{"kind": KINDS[kind], "start": start, "end": end, "plain": known} for start, kind, end, known in sorted(spans)]


def redact(text: str, marks: dict[str, str]) -> str:
    """The text with each span replaced by the mark of its kind; overlapping spans share one mark."""
    parts, end = [], 0
    for span in find_spans(text):
        if span["start"] >= end:
            parts += [text[end : span["start"]], marks[span["kind"]]]
        end = max(end, span["end"])
    return "".join(parts) + text[end:]


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))


def personal_data(text: Column) -> Column:
    """Spans of personal data: ``array<struct<kind, start, end, plain>>`` by start, then kind.

    ``plain`` is false for what only the normalised text shows. Kinds are sorted as in
    ``KINDS``. A null or empty text has no spans.
    """

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint,plain:boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([find_spans(t.as_py() or "") for t in texts], SPANS)

    return spans(text)


def without_personal_data(text: Column, marks: dict[str, str] | None = None) -> Column:
    """The text with personal data replaced by marks such as ``[EMAIL]``; null stays null."""
    marks = marks or {kind: f"[{kind.upper()}]" for kind in KINDS}

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else redact(t, marks) for t in texts.to_pylist()], pa.string())

    return redacted(text)
