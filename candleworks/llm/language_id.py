"""Language identification by compression.

For every language, a sample of its texts becomes a raw-content dictionary for zstandard. A text
is encoded with each dictionary in turn, and the language whose dictionary gives the smallest
result is chosen. Texts are reduced to lower-case letters and single spaces first, and long ones
are encoded in pieces, so that the dictionary counts throughout a text and not only at its start.

A text whose two smallest results are close is not ``accepted``: its language is a guess.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.llm.words import blocks, bound_batches

# Bounds of the training sample: spans of so many characters from so many texts of each language.
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 1024
DICTIONARY_BYTES = 64 << 10

PIECE_BYTES = 4096
LEVEL = 6
# Share by which the second-smallest result must exceed the smallest one.
MIN_MARGIN = 0.02

UNKNOWN = "und"
COLUMNS = {"lang_pred": pa.string(), "score": pa.float64(), "margin": pa.float64(), "accepted": pa.bool_()}

_OTHER = re.compile(r"[\W\d_]+")


class Dictionary(NamedTuple):
    """A language and the text that stands for it."""

    language: str
    content: bytes


def letters(text: str | None) -> bytes:
    """The words of a text in lower case, each followed by a space; empty when it has no letter."""
    kept = _OTHER.sub(" ", (text or "").lower()).strip()
    return f"{kept} ".encode("utf-8", "replace") if kept else b""


def fit(docs: DataFrame, text_column: str = "text", language_column: str = "lang", id_column: str = "doc_id") -> list[Dictionary]:
    """A dictionary for each language of the labelled texts, languages with more texts first.

    The sample takes the texts whose ids have the lowest hashes, and one span of each at a place that
    also follows from the hash. Rows without a language or a letter are passed over.
    """
    text, language, place = F.col(text_column), F.col(language_column), F.xxhash64(id_column)
    start = F.pmod(place, F.greatest(F.length(text) - SAMPLE_CHARS + 1, F.lit(1))).cast("int") + 1
    labelled = docs.filter(language.isNotNull() & text.rlike(r"\p{L}"))
    order = labelled.groupBy(language.alias("language")).count().orderBy(F.desc("count"), "language").collect()
    if not order:
        return []
    # Hashes spread evenly, so this many of a language's lowest ones hold the sample; the others needn't be ranked.
    highest = {row.language: min(2**63 - 1, -2**63 + 2**64 * 4 * SAMPLE_TEXTS // row["count"]) for row in order}
    bounds = F.create_map(*(F.lit(value) for pair in highest.items() for value in pair))
    drawn = labelled.filter(place <= bounds[language]).select(
        language.alias("language"), text.substr(start, F.lit(SAMPLE_CHARS)).alias("span"), place.alias("place"))
    ranked = drawn.withColumn("rank", F.row_number().over(Window.partitionBy("language").orderBy("place", "span")))
    texts: dict[str, list[bytes]] = {}
    for row in ranked.filter(F.col("rank") <= SAMPLE_TEXTS).orderBy("language", "rank").select("language", "span").toLocalIterator():
        texts.setdefault(row.language, []).append(letters(row.span))
    contents = ((row.language, b"".join(texts.get(row.language, []))[:DICTIONARY_BYTES]) for row in order)
    return [Dictionary(name, content) for name, content in contents if content]


def compressors(dictionaries: list[Dictionary]) -> list[zstandard.ZstdCompressor]:
    """One compressor for each language, ready to encode many short pieces."""
    made = []
    for _, content in dictionaries:
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, min_match=3, source_size=PIECE_BYTES, dict_size=len(content), write_content_size=False, write_dict_id=False)
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        made.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary))
    return made


def classify(text: str | None, languages: list[str], encoders: list[zstandard.ZstdCompressor]) -> tuple[str, float, float, bool]:
    """Language, score, margin and acceptance of one whole text.

    A language's weight halves with every byte that its result is longer than the smallest, and the score is
    the winner's share of all weights. Of equal results, the language learned from more texts wins.
    """
    content = letters(text)
    if not content or not languages:
        return UNKNOWN, 0.0, 0.0, False
    pieces = [content[at:at + PIECE_BYTES] for at in range(0, len(content), PIECE_BYTES)]
    sizes = [sum(len(encoder.compress(piece)) for piece in pieces) for encoder in encoders]
    smallest = min(sizes)
    best = sizes.index(smallest)
    others = sizes[:best] + sizes[best + 1:]
    margin = min(others) / smallest - 1 if others else 1.0
    score = 1 / sum(2.0 ** -min(size - smallest, 1000) for size in sizes)
    return languages[best], score, margin, margin >= MIN_MARGIN


def identify(docs: DataFrame, dictionaries: list[Dictionary], text_column: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score``, ``margin`` and ``accepted`` to each row, in place of columns of those names.

    Null texts and texts without letters get the language ``und`` and score 0, as do all texts when no language was learned.
    """
    bound_batches(docs.sparkSession)
    languages = [name for name, _ in dictionaries]
    kept = [f for f in docs.schema if f.name not in COLUMNS]
    passed = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = compressors(dictionaries)
        for part in blocks(batches, "_text"):
            found = [classify(text.as_py(), languages, encoders) for text in part.column("_text")]
            values = zip(*found) if found else [()] * len(COLUMNS)
            added = [pa.array(list(v), kind) for v, kind in zip(values, COLUMNS.values())]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in passed), *added], [*passed, *COLUMNS])

    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
    return docs.select(*(F.col(f"`{c}`") for c in passed), F.col(f"`{text_column}`").alias("_text")).mapInArrow(
        run, ", ".join([*types, "lang_pred string, score double, margin double, accepted boolean"]))
