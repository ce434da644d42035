"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Plainly written identifiers are found in the text as it stands. Disguised ones are
found in a normalised copy: small transducers replace look-alike letters, spelled
digits and "at" and "dot" by what they stand for, and keep for every character the
span of the source it came from. What is found in the copy is mapped back, so all
spans are code points of the source text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.llm.words import blocks, sums_by_row, text_bytes

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"

# Cyrillic and Greek letters that look like Latin ones, in the order of the letters below them.
LOOKALIKES = str.maketrans("аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅαορνικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                           "aeopcyxijsdhqwABEKMHOPCTXIJSaopvikABEZHIKMNOPTYX")
DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
          "seven": "7", "eight": "8", "nine": "9"}

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARKS = np.isin(np.arange(256), list(b"@0123456789"))

_DIGIT = f"(?:{'|'.join(DIGITS)}|[0-9])"
_GROUP = rf"(?:[0-9]{{2,}}|{_DIGIT}(?:[\s-]+{_DIGIT})*)"
_WHOLE_GROUP = rf"(?:[0-9]{{2,}}+|{_DIGIT}(?!\w)(?:[\s-]+{_DIGIT}(?!\w))*+)"
_RUN = rf"(?:{_DIGIT}|[0-9]{{2,}})(?!\w)"
_LABEL = "[a-z0-9-]{1,63}"
_DOT = r"(?:\s+dot\s+|\.)"
_SPELLED_DOT = re.compile(r"(?i)\s+dot\s+")
# "jane at example.org" is an address if one of these words stands shortly before it; "a look at example.org" is none.
CUE_CHARS = 40
_CUE = re.compile(r"(?i)\b(?:e-?mails?|mail|write|contact|reach|send|address|inbox)\b")
_INVISIBLE = "\u00ad\u200b-\u200f\u2060"
_FOREIGN = _INVISIBLE + "Ͱ-ϿЀ-ԯ！-～"  # Greek, Cyrillic, full width
_STYLED = "\U0001d400-\U0001d7ff"
# A text without any of these has no disguise; every transducer's changes need one of them. The pattern is
# written for RE2, whose \s is narrower, so anything but visible ASCII counts as a space.
DISGUISED = (rf"[{_FOREIGN}{_STYLED}]|\bdot\b|[\[({{<][^!-~]*(?:at|@|\.)[^!-~]*[\])}}>]"
             rf"|\b{_DIGIT}(?:[^!-,.-~]+{_DIGIT}){{7}}\b|\bplus[^!-,.-~]+{_DIGIT}"
             r"|[^!-~]at[^!-~]+(?:[a-z0-9-]+\.)+[a-z]")

Replace = Callable[[re.Match], str]


def _letters(match: re.Match) -> str:
    return unicodedata.normalize("NFKC", re.sub(f"[{_INVISIBLE}]", "", match[0])).translate(LOOKALIKES)


def _digits(match: re.Match) -> str:
    spelled = re.sub(r"(?i)\bdot\b", ".", re.sub(r"(?i)\bplus\b", "+", match[0]))
    return re.sub(r"[\s-]+", "", re.sub("(?i)" + "|".join(DIGITS), lambda m: DIGITS[m[0].lower()], spelled))


def _address(match: re.Match) -> str:
    """The address with its signs, or the text as it is where nothing but a bare "at" speaks for one."""
    begin = match.start()
    if "@" not in match[0] and not _SPELLED_DOT.search(match[0]) and not _CUE.search(match.string, max(0, begin - CUE_CHARS), begin):
        return match[0]
    return re.sub(r"(?i)\s+dot\s+", ".", re.sub(r"(?i)\s+at\s+", "@", match[0]))


TRANSDUCERS: list[tuple[re.Pattern, Replace]] = [
    (re.compile(f"[{_FOREIGN}{_STYLED}]"), _letters),
    (re.compile(r"(?i)\s?[\[({<]\s?(?:at|@)\s?[\])}>]\s?"), lambda match: "@"),
    (re.compile(r"(?i)\s?[\[({<]\s?(?:dot|\.)\s?[\])}>]\s?"), lambda match: "."),
    # A group without three more is passed over as a whole, so that no search begins again within it.
    (re.compile(rf"(?i)(?<!\w)(?:{_GROUP}(?:\s+dot\s+{_GROUP}){{3}}(?!\w)|{_WHOLE_GROUP})"),
     lambda match: _digits(match) if _SPELLED_DOT.search(match[0]) else match[0]),
    (re.compile(rf"(?i)(?<!\w)(?:plus[\s-]+|\+\s?)?{_DIGIT}(?:[\s-]+{_DIGIT}){{7,}}(?!\w)"), _digits),
    (re.compile(rf"(?i)(?<!\w)plus[\s-]+{_RUN}(?:[\s-]+{_RUN})*"), _digits),
    # After a spelled "at", the last part begins with a letter: "sold at 3.50" is no address.
    (re.compile(rf"(?i)(?<![\w.%+-])[a-z0-9._%+-]{{1,64}}(?:\s+at\s+(?=(?:{_LABEL}{_DOT})+[a-z])|@){_LABEL}(?:{_DOT}{_LABEL})+"), _address),
]


def normalise(text: str) -> tuple[str, np.ndarray, np.ndarray]:
    """The text without disguises, and where each of its characters begins and ends in the source."""
    begin = np.arange(len(text))
    end = begin + 1
    for pattern, replace in TRANSDUCERS:
        parts, begins, ends, at = [], [], [], 0
        for match in pattern.finditer(text):
            new = replace(match)
            if new == match[0]:
                continue
            parts += [text[at:match.start()], new]
            begins += [begin[at:match.start()], np.full(len(new), begin[match.start()])]
            ends += [end[at:match.start()], np.full(len(new), end[match.end() - 1])]
            at = match.end()
        if at:
            text = "".join([*parts, text[at:]])
            begin, end = np.concatenate([*begins, begin[at:]]), np.concatenate([*ends, end[at:]])
    return text, begin, end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            last = domain.end()
            yield start, last


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _count_digits(found: str) -> int:
    return sum("0" <= c <= "9" for c in found)


def find(text: str) -> list[tuple[str, int, int]]:
    """Identifiers written plainly, by kind and then by position."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(part) < 4 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in m[0].split(".")))]
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= _count_digits(m[0]) <= 15]


def find_disguised(text: str, plain: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Further identifiers, visible only in the normalised text; none overlaps a plain one."""
    clear, begin, end = normalise(text)
    if clear == text:
        return []
    spans = [(kind, int(begin[a]), int(end[b - 1])) for kind, a, b in find(clear)]
    return [s for s in spans if not any(s[1] < b and a < s[2] for _, a, b in plain)]


def find_all(text: str, disguised: bool) -> list[tuple[str, int, int, bool]]:
    plain = find(text)
    more = find_disguised(text, plain) if disguised else []
    both = [(*s, False) for s in plain] + [(*s, True) for s in more]
    return sorted(both, key=lambda s: (KINDS.index(s[0]), s[1]))


def _candidates(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which texts have an @ or digit at all, and which may hold a disguise."""
    data, offsets = text_bytes(column)
    disguised = pc.match_substring_regex(pc.fill_null(column, ""), DISGUISED, ignore_case=True)
    return sums_by_row(_MARKS[data], offsets) > 0, disguised.to_numpy(zero_copy_only=False)


def _apply(docs: DataFrame, text_column: str, added: str, make: Callable) -> DataFrame:
    name = added.split()[0]
    kept = [f for f in docs.schema if f.name != name or name == text_column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, text_column):
            column = part.column(text_column)
            marked, disguised = _candidates(column)
            spans = [find_all(column[i].as_py(), bool(disguised[i])) if marked[i] or disguised[i] else []
                     for i in range(len(column))]
            columns = {f.name: part.column(f.name) for f in kept if f.name != name} | {name: make(column, spans)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept if f.name != name]
    order = [f.name for f in kept] + [name] * (name != text_column)
    return docs.select(*(f"`{f.name}`" for f in kept)).mapInArrow(
        run, ", ".join([*types, added])).select(*(f"`{c}`" for c in order))


def find_spans(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``personal_spans`` to each row; none for null, empty and clean texts."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))
    names = ("kind", "start", "end", "disguised")
    return _apply(docs, text_column, f"personal_spans {SPANS}",
                  lambda column, spans: pa.array([[dict(zip(names, s)) for s in row] for row in spans], kind))


def _masked(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace every identifier by its kind in brackets; rows, columns and other text stay as they are."""
    def make(column: pa.Array, spans: list) -> pa.Array:
        return pa.array([_masked(column[i].as_py(), s) if s else column[i].as_py() for i, s in enumerate(spans)], pa.string())

    return _apply(docs, text_column, f"`{text_column}` string".replace("`", ""), make).select(*(f"`{c}`" for c in docs.columns))


def digest(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
