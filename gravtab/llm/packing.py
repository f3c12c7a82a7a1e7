"""Tokenized documents packed into full training sequences.

Harmonic packing: lengths fall into classes of reciprocal capacity, and a bin
of class j holds exactly j pieces. Documents may be cut, so each is cut to
pieces of exactly capacity/j tokens for j = 1, 2, 4, ...; then j pieces fill
a bin to the last token. Every task fills its own bins, without a shuffle.
The pieces a task has left at its end share bins, largest first, and what
remains after the last full bin makes shorter sequences, each a power of two
long. No sequence needs padding.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gravtab.llm.corpus import byte_texts, read_documents, text_slices

CAPACITY = 2048
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
# Token ids of words are remembered per worker process: so many words, each so long.
REMEMBERED_WORDS = 250_000
REMEMBERED_BYTES = 64
# Marks at the end of a word, after a letter, are tokens of their own.
END_MARKS = b",.;:!?*$%&#"

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


class _WordIds(dict):
    """Ids of a word as little-endian unsigned 32-bit integers.

    For tokenizers that ignore case and never join text across white space or
    letters with marks, so that the ids of a text are those of its words in
    turn, and a new word is often made of known ones.
    """

    def __init__(self, file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(file)

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(END_MARKS)
        if stem != word and stem.decode()[-1:].isalpha():
            return self[stem] + self[word[len(stem):]]
        if word.isalpha() and not word.islower():
            return self[word.lower()]
        packed = array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        if len(word) <= REMEMBERED_BYTES and len(self) < REMEMBERED_WORDS:
            self[word] = packed
        return packed


@cache
def _word_ids(file: str) -> _WordIds:
    """One memory for all tasks that a worker process runs."""
    return _WordIds(file)


def piece_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Whole capacities first, then falling powers of two."""
    rest = tokens % capacity
    return ([capacity] * (tokens // capacity)
            + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1])


class _Bins:
    """Fills bins of each piece length; ``placed`` holds finished rows."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.open: dict[int, list[tuple]] = {}
        self.placed: list[tuple] = []

    def add(self, piece: tuple, length: int) -> None:
        waiting = self.open.setdefault(length, [])
        waiting.append(piece)
        if len(waiting) * length == self.capacity:
            self._close(waiting, length)
            waiting.clear()

    def _close(self, pieces: list[tuple], length: int) -> None:
        for place, piece in enumerate(pieces):
            self.placed.append((*piece, self.sequence, place * length))
        self.sequence += 1

    def finish(self) -> None:
        left = [(length, piece) for length in sorted(self.open, reverse=True)
                for piece in self.open[length]]
        total = sum(length for length, _ in left)
        offset, sizes = 0, iter(piece_lengths(total, self.capacity))
        size = next(sizes, 0)
        for length, piece in left:
            self.placed.append((*piece, self.sequence, offset))
            offset += length
            if offset == size:
                self.sequence, offset, size = self.sequence + 1, 0, next(sizes, 0)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                   end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents with their places in sequences.

    ``docs`` needs doc_id and text; NULL text counts as empty. A document is
    the ids of its text and ``end_id``. Columns: doc_id, start (ids of the
    document before the piece), length, ids (little-endian unsigned 32-bit),
    doc_tokens, sequence_id, offset (place in the sequence). ``capacity`` is a
    power of two. Repeated rows are packed each for itself, and an empty table
    gives no pieces. sequence_id is unique but not gapless.
    """
    if capacity & (capacity - 1):
        raise ValueError(f"capacity {capacity} is not a power of two")
    end = end_id.to_bytes(4, "little")
    names = [field.split()[0] for field in PIECES.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer_file)
        bins = _Bins(capacity, TaskContext.get().partitionId() << 33)

        def placed() -> Iterator[pa.RecordBatch]:
            for first in range(0, len(bins.placed), 10_000):
                columns = list(zip(*bins.placed[first:first + 10_000]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if name == "ids" else pa.int64())
                     for name, c in zip(names, columns)], names=names)
            bins.placed.clear()

        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            for doc_id, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1))):
                ids = b"".join(map(words.__getitem__, text.split())) + end
                start, tokens = 0, len(ids) // 4
                for length in piece_lengths(tokens, capacity):
                    piece = ids[4 * start:4 * (start + length)]
                    bins.add((doc_id, start, length, piece, tokens), length)
                    start += length
            yield from placed()
        bins.finish()
        yield from placed()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, PIECES)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences: sequence_id, length and ids in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (pieces.groupBy("sequence_id")
            .agg(F.sum("length").alias("length"), parts.alias("_parts"))
            .select("sequence_id", "length",
                    F.aggregate("_parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids")))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Places of all documents' pieces, with a checksum of their ids.

    The vocabulary is in ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    return piece_places(pack_documents(read_documents(spark, base_dir), vocabulary_file(tokenizer_dir)))


def vocabulary_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)


def piece_places(pieces: DataFrame) -> DataFrame:
    """Pieces with the checksum ids_crc32 in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
