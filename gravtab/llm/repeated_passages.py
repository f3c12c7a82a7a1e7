"""Passages that occur more than once in a corpus, removed byte by byte.

A byte goes if a string of PASSAGE bytes around it starts anywhere else too.
Sorting every suffix would move many times the corpus. But equal passages have
equal anchors, the places where a hash of GRAM bytes is the smallest of the
passage, about one in 85 bytes. So only suffixes at anchors are sorted, each
with the bytes before it, and only at anchors whose GRAM bytes occur again.

The sort is a distributed merge sort that knows common prefixes: tasks
exchange sorted, front-coded runs and merge them by loser trees. Neighbours
with the same GRAM bytes form a group, in which every passage around the
anchors is looked up among the others'.

A common line has more anchors than a task can hold. What stands around such
anchors is looked at once for all places with the same surroundings, and its
passages are counted by their hashes, which spreads one group over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType
from zstandard import compress, decompress

from gravtab.llm.corpus import byte_texts, read_documents, text_slices, with_text_features
from gravtab.llm.front_coding import common_prefix, decode_run, encode_run, merge_runs
from gravtab.session import store_table

PASSAGE = 200
GRAM = 32
BEFORE = PASSAGE - GRAM
# Strings per sorted run, and about so many per merging task.
RUN_STRINGS = 100_000
MERGED_STRINGS = 50_000
# Passages of a group looked up at a time.
COMPARED = 1_000_000
# Anchors with the same GRAM bytes that still meet in one task, at 3 kB each.
CROWDED = 20_000
# Passages around crowded anchors are first looked up so many at a time, by the
# bytes they share; this divides the BEFORE + 1 passages of an anchor.
ABREAST = 13
# Surroundings whose passages are hashed and compared at a time.
HASHED = 3000

_FACTORS = np.random.default_rng(1).integers(0, 2 ** 63, 5, np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS = np.cumprod(np.full(BEFORE + PASSAGE, _FACTORS[4]), dtype=np.uint64)
KEY = ["_text_hash", "_text_check"]


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of a text. Every passage contains one,
    at a place that depends on the passage alone."""
    if len(text) < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = np.empty(len(text) - 7, np.uint64)
    for start in range(8):
        part = np.frombuffer(text, "<u8", (len(text) - start) // 8, start)
        words[start::8] = part
    size = len(text) - GRAM + 1
    hashes = sum(words[8 * i:8 * i + size] * _FACTORS[i] for i in range(GRAM // 8))
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _FACTORS[4]
    hashes ^= hashes >> np.uint64(29)
    least = _sliding(np.minimum, hashes, BEFORE + 1)
    edge = np.zeros(BEFORE, np.uint64)
    least = _sliding(np.maximum, np.concatenate([edge, least, edge]), BEFORE + 1)
    places = np.flatnonzero(hashes == least)
    return places, hashes[places].view(np.int64)


def _runs(batches: Iterator, parts: int) -> Iterator[pd.DataFrame]:
    """Sorted runs of the strings at repeated anchors, for each merging task.

    A string is what follows the anchor, then what stands before it backwards.
    """
    strings: list[tuple] = []
    seen = set()

    def sorted_runs() -> Iterator[pd.DataFrame]:
        strings.sort()
        first = 0
        while first < len(strings):
            last = first
            while last < len(strings) and strings[last][0] == strings[first][0]:
                last += 1
            part = strings[first:last]
            shared, sizes, rests = encode_run([s[1] for s in part])
            # Column by column: most strings have the same lengths.
            numbers = np.array([s[2:] for s in part], np.int64).T
            yield pd.DataFrame({"part": [part[0][0]], "shared": [shared], "sizes": [sizes],
                                "rests": [compress(rests)], "places": [compress(numbers.tobytes())]})
            first = last
        strings.clear()

    for batch in batches:
        for packed, key, check, grams in zip(*(
                batch.column(name).to_pylist() for name in ("_packed", *KEY, "grams"))):
            if not grams or (key, check) in seen:
                continue
            seen.add((key, check))
            text = decompress(packed)
            places, hashes = anchors(text)
            again = np.isin(hashes, np.array(grams, np.int64))
            for place, gram in zip(places[again].tolist(), hashes[again].tolist()):
                after = text[place:place + PASSAGE]
                before = text[max(0, place - BEFORE):place][::-1]
                strings.append((gram % parts, after + before, key, check, place, len(after), len(before)))
            if len(strings) >= RUN_STRINGS:
                yield from sorted_runs()
    yield from sorted_runs()


def _pair_span(a: tuple, b: tuple) -> tuple[int, int]:
    """(before, after): how far two strings agree around their anchors."""
    after = min(common_prefix(a[0], b[0]), a[4], b[4])
    before = common_prefix(a[0][a[4]:], b[0][b[4]:])
    return before, after


def _running_sums(strings: list[tuple[bytes, int, int]]) -> np.ndarray:
    """Running sums over the bytes around the anchor of each (string, after,
    before): equal passages at the same distance from the anchor have equal
    differences."""
    sums = np.zeros((len(strings), BEFORE + PASSAGE + 1), np.uint64)
    for row, (string, after, before) in enumerate(strings):
        sums[row, BEFORE + 1:BEFORE + 1 + after] = np.frombuffer(string, np.uint8, after)
        sums[row, BEFORE + 1 - before:BEFORE + 1] = np.frombuffer(string, np.uint8, before, after)[::-1]
    sums[:, 1:] += np.uint64(1)
    sums[:, 1:] *= _POWERS
    return np.cumsum(sums, axis=1, out=sums)


def _group_spans(group: list[tuple]) -> Iterator[tuple]:
    """(hash, check, start, end) of repeated passages in a group of
    (string, hash, check, place, after, before)."""
    if len(group) == 2:
        before, after = _pair_span(*group)
        if before + after >= PASSAGE:
            for _, key, check, place, _, _ in group:
                yield key, check, place - before, place + after
        return
    sums = _running_sums([(string, after, before) for string, _, _, _, after, before in group])
    again = np.zeros((len(group), BEFORE + 1), bool)
    columns = max(1, COMPARED // len(group))
    for first in range(0, BEFORE + 1, columns):
        last = min(first + columns, BEFORE + 1)
        passages = sums[:, first + PASSAGE:last + PASSAGE] - sums[:, first:last]
        order = np.argsort(passages, axis=0, kind="stable")
        ordered = np.take_along_axis(passages, order, 0)
        same = np.zeros((len(group) + 1, last - first), bool)
        same[1:-1] = ordered[1:] == ordered[:-1]
        np.put_along_axis(again[:, first:last], order, same[1:] | same[:-1], 0)
    starts = np.arange(BEFORE + 1) - BEFORE
    for row, (_, key, check, place, after, before) in enumerate(group):
        found = starts[again[row] & (starts >= -before) & (starts + PASSAGE <= after)]
        if len(found):
            breaks = np.flatnonzero(np.diff(found) > 1)
            for first, last in zip(found[np.r_[0, breaks + 1]].tolist(), found[np.r_[breaks, -1]].tolist()):
                yield key, check, place + first, place + last + PASSAGE


def _merged_spans(runs: pd.DataFrame) -> pd.DataFrame:
    """Repeated passages among the runs of one merging task."""
    places = [np.frombuffer(decompress(p), np.int64).reshape(5, -1).T.tolist() for p in runs["places"]]
    strings = [list(decode_run(shared, sizes, decompress(rests)))
               for shared, sizes, rests in zip(runs["shared"], runs["sizes"], runs["rests"])]
    at, group, spans = [0] * len(places), [], []
    for shared, run in merge_runs(map(iter, strings)):
        if shared < GRAM and group:
            if len(group) > 1:
                spans.extend(_group_spans(group))
            group = []
        group.append((strings[run][at[run]][1], *places[run][at[run]]))
        at[run] += 1
    if len(group) > 1:
        spans.extend(_group_spans(group))
    return pd.DataFrame(spans, columns=[*KEY, "start", "end"])


def _surroundings(batches: Iterator, crowded: frozenset[int]) -> Iterator[pa.RecordBatch]:
    """Crowded anchors of each text, with a hash of what stands around them.

    The bytes themselves come with the first such anchor of the task. From the
    third on it is certain that they occur again, so only the place is given,
    joined with the one before it if they overlap.
    """
    times: dict[int, int] = {}
    seen = set()
    for batch in (part for whole in batches for part in text_slices(whole, 0)):
        rows: list[list] = []
        for text, key, check in zip(byte_texts(batch.column(0)), batch.column(1).to_pylist(),
                                    batch.column(2).to_pylist()):
            if (key, check) in seen:
                continue
            seen.add((key, check))
            certain = None
            places, hashes = anchors(text)
            for place, gram in zip(places.tolist(), hashes.tolist()):
                if gram not in crowded:
                    continue
                after = text[place:place + PASSAGE]
                before = text[max(0, place - BEFORE):place][::-1]
                around = int.from_bytes(hashlib.blake2b(bytes([len(before)]) + after + before, digest_size=8).digest(),
                                        "big", signed=True)
                number = times.get(around, 0)
                times[around] = min(number + 1, 2)
                start, end = place - len(before), place + len(after)
                if number < 2:
                    rows.append([key, check, start, end, place, around, None if number else after + before])
                elif certain and start <= certain[3]:
                    certain[3] = end
                else:
                    certain = [key, check, start, end, None, None, None]
                    rows.append(certain)
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 7,
                                                            [pa.int64()] * 6 + [pa.binary()])],
            names=[*KEY, "start", "end", "place", "around", "string"])


def _passage_hashes(batches: Iterator, width: int) -> Iterator[pa.RecordBatch]:
    """Hashes of the bytes shared by each ``width`` neighbouring passages from
    passage ``first`` up to ``last`` of the given surroundings, each with the
    times it was met.

    Surroundings are compared right here first. The first and the last passage
    that this finds again come without a hash. Only passages outside of them
    can still matter, so only those name the surroundings they are looked up for.
    """
    at = np.arange(0, BEFORE + 1, width)
    for batch in (whole.slice(i, HASHED) for whole in batches for i in range(0, whole.num_rows, HASHED)):
        number, times, before, after, first, last = (
            batch.column(name).to_numpy() for name in ("number", "times", "before", "after", "first", "last"))
        sums = _running_sums(list(zip(batch.column("string").to_pylist(), after.tolist(), before.tolist())))
        hashes = (sums[:, at + PASSAGE] - sums[:, at + width - 1]).view(np.int64)
        first, last = np.maximum(first, BEFORE - before), np.minimum(last, after - GRAM)
        rows, columns = np.nonzero((at + width > first[:, None]) & (at <= last[:, None]))
        if not len(rows):
            continue
        passages = hashes[rows, columns]
        order = np.lexsort((passages, columns))
        rows, columns, passages = rows[order], columns[order], passages[order]
        starts = np.flatnonzero(np.r_[True, (columns[1:] != columns[:-1]) | (passages[1:] != passages[:-1])])
        met = np.add.reduceat(times[rows], starts)
        again = np.repeat(met > 1, np.diff(np.r_[starts, len(rows)]))
        low, high = np.full(len(number), len(at)), np.full(len(number), -1)
        np.minimum.at(low, rows[again], columns[again])
        np.maximum.at(high, rows[again], columns[again])
        rows, columns, passages = rows[starts], columns[starts], passages[starts]
        settled = (met > 1) | ((columns > low[rows]) & (columns < high[rows]))
        found = np.flatnonzero(high >= 0)
        none = np.zeros(2 * len(found), np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[number[rows], number[found], number[found]], mask=np.r_[settled, none > 0]),
             pa.array(np.r_[met, none]), pa.array(np.r_[at[columns], at[low[found]], at[high[found]]]),
             pa.array(np.r_[passages, none], mask=np.r_[np.zeros(len(rows), bool), none == 0])],
            names=["number", "times", "at", "passage"])


def _crowded_spans(docs: DataFrame, crowded: frozenset[int]) -> DataFrame:
    """Repeated passages around crowded anchors: key of the text, start, end.

    All passages of an anchor overlap, so the first and the last repeated one
    bound what goes.
    """
    places = store_table(_keyed(docs.select("text")).mapInArrow(
        lambda batches: _surroundings(batches, crowded),
        "_text_hash bigint, _text_check bigint, start bigint, end bigint, place bigint, around bigint, string binary"),
        "crowded")
    open_places = places.where("around is not null")
    strings = store_table(open_places.groupBy("around").agg(
        F.count(F.lit(1)).alias("times"), F.max("string").alias("string"),
        F.max(F.col("place") - F.col("start")).alias("before"), F.max(F.col("end") - F.col("place")).alias("after"))
        # Numbers take less room in the joins below than hashes.
        .withColumn("number", F.monotonically_increasing_id()), "surroundings")
    asked = strings.withColumns({"first": F.lit(0).cast("bigint"), "last": F.lit(BEFORE).cast("bigint")})
    for width in (ABREAST, 1):
        passages = store_table(asked.mapInArrow(
            lambda batches, width=width: _passage_hashes(batches, width),
            "number bigint, times bigint, at bigint, passage bigint"), "passages")
        hashed = passages.where("passage is not null")
        again = hashed.groupBy("at", "passage").agg(F.sum("times").alias("n")).where("n > 1").drop("n")
        found = (hashed.where("number is not null").join(again, ["at", "passage"]).select("number", "at")
                 .unionAll(passages.where("passage is null").select("number", "at")).groupBy("number")
                 .agg(F.min("at").alias("first"), (F.max("at") + width - 1).alias("last")))
        asked = strings.join(found, "number")
    looked_up = open_places.join(asked.select("around", "first", "last"), "around").select(
        *KEY, (F.col("place") + F.col("first") - BEFORE).alias("start"),
        (F.col("place") + F.col("last") - BEFORE + PASSAGE).alias("end"))
    return places.where("around is null").select(*KEY, "start", "end").unionAll(looked_up)


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("_text_hash", F.xxhash64(text)).withColumn("_text_check", F.crc32(text))


def _packed(docs: DataFrame, row: Column) -> DataFrame:
    """``row`` (a struct of what is kept), the key of the text and the text
    compressed, for joins that move whole texts."""
    return with_text_features(_keyed(docs.select(row.alias("_row"), "text")), ["_row", *KEY],
                              StructType([StructField("_packed", BinaryType())]),
                              lambda texts: [[compress(text) for text in texts]])


def repeated_spans(docs: DataFrame, packed: DataFrame) -> DataFrame:
    """Repeated passages of each distinct text: its key, _copies (2 or
    more if the whole text occurs again) and _spans, an array of (start, end)
    byte places that may overlap.

    ``packed`` holds the compressed texts of ``docs``. A left join here and
    another where the spans are used let Spark move the texts once for both.
    """
    def grams(texts: list[bytes]) -> list:
        return [[anchors(text)[1] for text in texts]]

    found = with_text_features(_keyed(docs.select("text")), KEY, StructType([
        StructField("grams", ArrayType(LongType()))]), grams)
    found = store_table(found.select(*KEY, F.posexplode("grams").alias("at", "gram")), "anchors")
    again = store_table(found.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "grams")
    many = again.where(F.col("n") > CROWDED).select("gram")
    crowded = frozenset(many.toArrow().column("gram").to_pylist())
    # Crowded anchors skip the join, where they would all meet in one task.
    common = found.join(F.broadcast(many), "gram").select(*KEY, "at", F.lit(None).cast("bigint").alias("gram"))
    others = (found.join(F.broadcast(many), "gram", "left_anti")
              .join(again.where(F.col("n") <= CROWDED).select("gram"), "gram").select(*KEY, "at", "gram"))
    listed = store_table(others.unionAll(common).groupBy(*KEY)
                         .agg(F.collect_set("gram").alias("grams"),
                              F.sum((F.col("at") == 0).cast("int")).alias("_copies")), "repeated")
    total = listed.agg(F.sum(F.size("grams"))).first()[0] or 0
    parts = int(total // MERGED_STRINGS) + 1
    texts = packed.join(listed.where(F.size("grams") > 0).select(*KEY, "grams"), KEY, "left")

    def runs(batches: Iterator) -> Iterator:
        for frame in _runs(batches, parts):
            yield pa.RecordBatch.from_pandas(frame, preserve_index=False)

    spans = (texts.mapInArrow(runs, "part bigint, shared binary, sizes binary, rests binary, places binary")
             .groupBy("part").applyInPandas(_merged_spans, "_text_hash bigint, _text_check bigint, start bigint, end bigint"))
    if crowded:
        spans = spans.unionAll(_crowded_spans(docs, crowded))
    spans = spans.groupBy(*KEY).agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
    return listed.select(*KEY, "_copies").join(spans, KEY, "left")


def _kept_parts(text: bytes, spans: list[dict] | None, copies: int | None) -> tuple[list[bytes], int]:
    """What is left of a text, in order, and the number of removed runs."""
    if (copies or 0) > 1:
        return [], 1
    parts, at, runs = [], 0, 0
    last = -1
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if start > last:
            runs += 1
            parts.append(text[at:start])
        last = max(last, end)
        at = last
    return [*parts, text[at:]], runs


def _cut(docs: DataFrame, row: Column, fields: StructType, describe) -> DataFrame:
    """``row`` as the struct _row and the columns that ``describe`` makes of
    (text, parts left, removed runs)."""
    packed = _packed(docs, row)
    marked = (packed.join(repeated_spans(docs, packed), KEY, "left")
              .select("_row", "_packed", "_copies", "_spans"))
    schema = StructType([marked.schema["_row"], *fields.fields])

    def run(batches: Iterator) -> Iterator:
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            rows = [describe(decompress(text), copies, spans) for text, copies, spans in zip(
                *(batch.column(name).to_pylist() for name in ("_packed", "_copies", "_spans")))]
            new = [pa.array(values) for values in zip(*rows)] if rows else [pa.array([])] * len(fields)
            yield pa.RecordBatch.from_arrays([batch.column("_row"), *new], names=schema.fieldNames())

    return marked.mapInArrow(run, schema)


def passage_digest(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and the
    SHA-256 of the bytes left, for every document.

    ``docs`` needs doc_id and text. NULL and empty texts lose nothing, as do
    texts shorter than a passage. Repeated rows are copies of each other.
    """
    def digest(text: bytes, copies: int | None, spans: list[dict] | None) -> tuple:
        parts, runs = _kept_parts(text, spans, copies)
        left = b"".join(parts)
        return len(text), len(text) - len(left), runs, hashlib.sha256(left).hexdigest()

    fields = StructType([StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")]
                        + [StructField("kept_sha256", StringType())])
    return _cut(docs, F.struct("doc_id"), fields, digest).select("_row.doc_id", *fields.fieldNames())


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of the texts, columns unchanged.

    A character that a cut splits goes too. Documents stay even if nothing is
    left of their text. Other columns may have any names.
    """
    def left(text: bytes, copies: int | None, spans: list[dict] | None) -> tuple:
        return (b"".join(_kept_parts(text, spans, copies)[0]).decode(errors="ignore"),)

    row = F.struct(F.col("text").isNotNull().alias("has_text"),
                   *[F.col(c).alias(f"c{i}") for i, c in enumerate(docs.columns) if c != "text"])
    cut = _cut(docs, row, StructType([StructField("left", StringType())]), left)
    return cut.select(*[(F.when(F.col("_row.has_text"), F.col("left")) if c == "text" else F.col(f"_row.c{i}")).alias(c)
                        for i, c in enumerate(docs.columns)])


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated passages of all documents."""
    return passage_digest(read_documents(spark, base_dir))
