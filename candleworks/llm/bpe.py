"""Byte-level BPE encoding and decoding of whole corpora.

Few of a corpus's pre-tokens are distinct, so each distinct one is encoded once:

1. Every block of documents turns its pre-tokens into positions in a vocabulary
   of its own, and writes both (the *coded* table), bucketed by block.
2. The vocabularies are shuffled by the hash of the word, packed into one row for
   each block and hash part. All blocks' copies of a word meet in one partition and
   share its encoding, so a word is sent once per block, however often it is used.
3. The ids go back to their blocks, where the positions pick them up in order. The
   positions stay in their buckets and are never shuffled.

Decoding looks each id up in the table of token bytes. The vocabulary file is the
only thing broadcast; its size does not depend on the corpus.
"""

from __future__ import annotations

import base64
import uuid
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.llm.words import BATCH_BYTES, blocks, bound_batches, hashes, text_bytes
from candleworks.session import workspace

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Blocks end with a batch, so they hold 6 to 14 MB.
BLOCK_BYTES = 6 << 20
OUTPUT_ROWS = 1000
PIECE_CHARS = 1 << 20

PARTS = 4096
MOST_BUCKETS = 100_000

_CODED = "block long, part int, packed binary"
_PACKING = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5))
# Vocabularies are stored twice, and sorted words gain from a longer search.
_WORD_PACKING = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 12))


def read_ranks(path: str) -> bytes:
    """The rank file: a line for each token, its bytes in base 64 and its id."""
    with open(path, "rb") as file:
        return file.read()


def token_table(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> tiktoken.Encoding:
    """Merges a given pre-token: its pattern takes any string as one piece."""
    return tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=token_table(ranks), special_tokens={})


@lru_cache(maxsize=1)
def _token_bytes(ranks: bytes) -> pa.Array:
    by_id = {rank: token for token, rank in token_table(ranks).items()}
    return pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.large_binary())


class _Vocabulary(dict):
    """Numbers words in the order they first appear."""

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        return code


def _pieces(text: str) -> Iterator[str]:
    """Cut a very long text before single spaces between words, where no pre-token crosses."""
    begin = 0
    while len(text) - begin > PIECE_CHARS:
        cut = _CUT.search(text, begin + PIECE_CHARS)
        if cut is None:
            break
        yield text[begin:cut.start()]
        begin = cut.start()
    yield text[begin:]


_CUT = regex.compile(r"(?<=\S) (?=\S)")


def _pack(options: pa.ipc.IpcWriteOptions = _PACKING, **columns: pa.Array) -> bytes:
    sink, batch = pa.BufferOutputStream(), pa.record_batch(columns)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(packed: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed.as_buffer()).read_next_batch()


class _Block:
    """Texts as positions in a vocabulary of their own."""

    def __init__(self) -> None:
        self.vocabulary, self.codes, self.lengths, self.ids, self.n_bytes = _Vocabulary(), array("I"), [], [], 0

    def add(self, rows: pa.RecordBatch, find: Callable[[str], list[str]]) -> None:
        for text in rows.column("text"):
            before = len(self.codes)
            for piece in _pieces(text.as_py() or ""):
                self.codes.extend(map(self.vocabulary.__getitem__, find(piece)))
            self.lengths.append(len(self.codes) - before)
        self.ids.append(rows.column("id"))
        self.n_bytes += rows.column("text").nbytes

    def packed(self, parts: int) -> pa.RecordBatch:
        """A row with the positions, as part -1, and one for each hash part of the vocabulary; ``order`` has the codes of all parts' words."""
        spelled = pa.array(list(self.vocabulary), pa.string())
        data, offsets = text_bytes(spelled)
        part = (hashes(data, offsets[:-1], offsets[1:]) % np.uint64(parts)).astype(np.int32)
        order = pc.sort_indices(pa.table({"part": part, "word": spelled}), [("part", "ascending"), ("word", "ascending")])
        part, spelled = part[order], spelled.take(order)
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)] if len(part) else [0]

        # Bytes of equal rank stand together: codes of frequent words are low, so the upper ones are mostly zeros.
        planes = np.frombuffer(self.codes, np.uint32).view(np.uint8).reshape(-1, 4).T.ravel()
        packed = [_pack(lists=pa.array([self.lengths], pa.list_(pa.int32())), planes=pa.array([planes.tobytes()], pa.binary()),
                        ids=pa.ListArray.from_arrays(pa.array([0, len(self.lengths)], pa.int32()), pa.concat_arrays(self.ids)),
                        order=pa.ListArray.from_arrays(pa.array([0, len(order)], pa.int32()), order.cast(pa.int32())))]
        packed += [_pack(_WORD_PACKING, word=spelled[a:b]) for a, b in zip(cuts, cuts[1:])]
        return pa.record_batch({"block": pa.array(np.full(len(packed), uuid.uuid4().int >> 65)),
                                "part": pa.array([-1, *part[cuts[:-1]].tolist()], pa.int32()), "packed": pa.array(packed, pa.binary())})


def _code_words(parts: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, block = regex.compile(SPLIT).findall, _Block()
        for rows in blocks(batches, "text", BATCH_BYTES):
            block.add(rows, find)
            if block.n_bytes >= BLOCK_BYTES:
                yield block.packed(parts)
                block = _Block()
                pa.default_memory_pool().release_unused()
        if block.lengths:
            yield block.packed(parts)

    return run


def _encode_words(ranks: Broadcast) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(ranks.value).encode_ordinary
        known: dict[str, list[int]] = {}
        current = None
        for batch in batches:
            for part, block, packed in zip(batch.column("part").to_pylist(), batch.column("block"), batch.column("packed")):
                if part != current:  # no later block has words of the last part
                    current, known = part, {}
                vocabulary = _unpack(packed)
                tokens = [known.get(word) or known.setdefault(word, encode(word)) for word in vocabulary.column("word").to_pylist()]
                yield pa.record_batch({"block": pa.array([block.as_py()]), "part": pa.array([part], pa.int32()),
                                       "packed": pa.array([_pack(tokens=pa.array(tokens, pa.list_(pa.int32())))], pa.binary())})

    return run


def _reassemble(id_name: str, id_type: pa.DataType) -> Callable:
    schema = pa.schema([(id_name, id_type), ("token_ids", pa.list_(pa.int32()))])

    def run(texts: pa.Table, vocabulary: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        rows = _unpack(texts.column("packed")[0])
        lengths = rows.column("lists")[0].values.to_numpy()
        planes = np.frombuffer(rows.column("planes")[0].as_buffer(), np.uint8).reshape(4, -1)
        codes = np.ascontiguousarray(planes.T).view(np.uint32).ravel()
        parts = [_unpack(packed) for packed in vocabulary.sort_by("part").column("packed")]
        tokens = pa.array([], pa.list_(pa.int32()))
        if parts:
            spelled = pa.Table.from_batches(parts).combine_chunks()
            tokens = spelled.column("tokens").chunk(0).take(pc.sort_indices(rows.column("order")[0].values))
        taken = tokens.take(pa.array(codes))
        ends = np.concatenate(([0], np.cumsum(lengths)))
        offsets = taken.offsets.to_numpy()[ends] - taken.offsets[0].as_py()
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), taken.flatten())
        table = pa.Table.from_arrays([rows.column("ids")[0].values, lists], schema=schema)
        return pa.Table.from_batches(table.to_batches(max_chunksize=OUTPUT_ROWS), schema)

    return run


def encode(docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The token ids of every whole text: the id column and ``token_ids``.

    A row comes out for each row that goes in, repeated and null ids included. A
    null or empty text has no tokens; special tokens' strings are ordinary text.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    spelled = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = spelled.schema["id"].dataType.simpleString()
    n_inputs = max(1, spelled.rdd.getNumPartitions())
    parts = min(PARTS, 4 * n_inputs)
    table = f"coded_{uuid.uuid4().hex}"
    (spelled.mapInArrow(_code_words(parts), _CODED).write.option("path", workspace(spark, "coded"))
     .bucketBy(min(MOST_BUCKETS, n_inputs), "block").saveAsTable(table))
    coded = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only its name; the files are outside the warehouse
    tokens = (coded.filter("part >= 0").select("part", "block", "packed").repartition("part").sortWithinPartitions("part")
              .mapInArrow(_encode_words(spark.sparkContext.broadcast(ranks)), _CODED))
    texts = coded.filter("part < 0").select("block", "packed")
    arrow_id = pa.int64() if id_type == "bigint" else pa.int32() if id_type == "int" else pa.string()
    return texts.groupBy("block").cogroup(tokens.groupBy("block")).applyInArrow(
        _reassemble(id_column, arrow_id), f"`{id_column}` {id_type}, token_ids array<int>")


def decode(encoded: DataFrame, ranks: bytes, ids_column: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes of each row's tokens; null ids give null."""
    spark = encoded.sparkSession
    shared = spark.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_bytes(shared.value)
        for batch in batches:
            lists = batch.column(ids_column)
            spelled = table.take(lists.flatten())
            data = spelled.buffers()[2]
            at = np.frombuffer(spelled.buffers()[1], np.int64)[spelled.offset:spelled.offset + len(spelled) + 1]
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            ends = at[np.concatenate(([0], np.cumsum(sizes)))] if len(spelled) else np.zeros(len(lists) + 1, np.int64)
            whole = pa.py_buffer(b"") if data is None else data
            rows = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends.astype(np.int64)), whole])
            decoded = pc.if_else(lists.is_valid(), rows, None).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "decoded")
    return encoded.drop("decoded").mapInArrow(run, f"{kept}, decoded binary")
