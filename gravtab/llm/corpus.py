"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gravtab.sources.tables import read_table

# A word is a run of bytes other than space, tab, line feed, vertical tab,
# form feed and carriage return. bytes.split() cuts at the same six bytes.
WORD = r"[^\x20\x09-\x0D]+"

# Host and path of a url.
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"

# A running total sorts the rows of one of 2**CELL_BITS slices of the order
# at a time, so no task sorts a whole group.
CELL_BITS = 12

# Texts are split into words so many bytes at a time (at least one text).
SLICE_BYTES = 1_000_000


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def count_words(text: str | Column) -> Column:
    """Words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def url_host(url: str | Column) -> Column:
    """What follows the first "://" up to a slash, question mark or hash, with
    A-Z lower-cased; empty for NULL or without "://"."""
    host = F.coalesce(F.regexp_extract(url, URL, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str | Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def running_start(rows: DataFrame, order: str, value: str, start: str,
                  groups: Sequence[str] = (), ties: Sequence[str] = ()) -> DataFrame:
    """Add ``start``: the sum of ``value`` over the rows that come earlier in
    the unsigned order of the hash column ``order``, within ``groups``.

    The order is cut into equal slices. Sums per slice (a hash aggregation)
    give each slice its offset, and each slice is then summed on its own, so
    a group that holds most rows is spread over thousands of windows.
    ``rows`` is read twice and must return the same rows each time.
    Columns of ``groups`` may hold NULL, which is a group of its own.
    """
    groups = list(groups)
    sliced = rows.withColumn("_cell", F.shiftrightunsigned(F.col(order), 64 - CELL_BITS))
    earlier = Window.partitionBy(*groups).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sliced.groupBy(*groups, "_cell").agg(F.sum(value).alias("_sum"))
               .withColumn("_offset", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
               .select(*[F.col(g).alias("_g_" + g) for g in groups],
                       F.col("_cell").alias("_c"), "_offset"))
    same = F.col("_cell") == F.col("_c")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col("_g_" + g))
    before = (Window.partitionBy(*groups, "_cell").orderBy(order, *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (sliced.withColumn("_before", F.coalesce(F.sum(value).over(before), F.lit(0)))
            .join(offsets, same)
            .withColumn(start, F.col("_offset") + F.col("_before"))
            .drop("_cell", "_before", "_c", "_offset", *["_g_" + g for g in groups]))


def byte_texts(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; NULL becomes the empty text."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def text_slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about SLICE_BYTES of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    starts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(part)]
    for first, last in zip(starts[:-1].tolist(), starts[1:].tolist()):
        yield batch.slice(first, last - first)


def with_text_features(docs: DataFrame, keep: Sequence[str], fields: StructType,
                       features: Callable[[list[bytes]], list]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and new columns computed from the text.

    ``features`` gets the texts of some rows and returns one list or
    array per field. Rows stay where they are; nothing is shuffled.
    """
    chosen = docs.select(*keep, F.col("text").alias("_text"))
    schema = StructType(chosen.schema.fields[:-1] + fields.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, len(keep))):
            new = features(byte_texts(batch.column(len(keep))))
            yield pa.RecordBatch.from_arrays(
                batch.columns[:len(keep)] + [pa.array(values) for values in new],
                names=schema.fieldNames())

    return chosen.mapInArrow(run, schema)
