"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Texts become sets of word shingles. Documents whose signatures agree in one
band of hashes are candidates. A candidate pair's signatures are compared
batch by batch, and the pair is dropped as soon as the posterior probability
of a similarity of 0.8 or more falls under a chosen miss probability. The
survivors are compared on their whole sets.

A bucket of n documents never makes n * n pairs. A few leaders are compared
with the rest; what they link is one component already and needs no further
comparison. Only buckets that still hold several components get more new
leaders, until every pair in them is linked, compared or out of reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from gravtab.llm.components import smallest_reachable
from gravtab.llm.corpus import read_documents, with_text_features
from gravtab.session import store_table

SIMILAR_PERCENT = 80
SHINGLE_WORDS = 5
# 32 bands of 5 hashes miss a pair of similarity 0.8 three times in a million.
BANDS = 32
BAND_HASHES = 5
BATCH_HASHES = 32
MISS = 1e-6
# Up to so many ids are sent to all tasks; more are joined by a shuffle.
SENT_IDS = 500_000
# Each round has so many times the leaders of the one before.
MORE_LEADERS = 8
# Pairs compared at a time.
COMPARED_PAIRS = 500
# Bits of a set's parity sketch; a multiple of 64.
SKETCH_BITS = 1024
# Shingles hashed at a time, to stay in the processor's cache.
HASHED = 1 << 16

_ODD = np.random.default_rng(0).integers(0, 2 ** 32, (2, BANDS * BAND_HASHES), np.uint32) | np.uint32(1)
_PRIMES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _PRIMES[0]
    return (x ^ (x >> np.uint64(29))) * _PRIMES[1]


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words, A-Z
    lower-cased; of all words as one run if there are fewer."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1 if size else 0, np.uint64)
    for place in range(size):
        runs = _mixed(runs * _PRIMES[2] + hashes[place:place + len(runs)])
    return np.unique(runs)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signatures, one row per set that isn't empty."""
    out = np.empty((len(sets), BANDS * BAND_HASHES), np.uint32)
    ends = np.cumsum([len(s) for s in sets])
    first = 0
    while first < len(sets):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + HASHED)))
        values = (np.concatenate(sets[first:last]) >> np.uint64(32)).astype(np.uint32)
        starts = np.r_[0, ends[first:last - 1] - done]
        for i, (factor, plus) in enumerate(_ODD.T):
            out[first:last, i] = np.minimum.reduceat(values * factor + plus, starts)
        first = last
    return out


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Each shingle flips one bit. The sketches of two sets differ in at most
    as many bits as there are shingles in just one of the sets."""
    odd = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _differing_bits(a: str, b: str) -> Column:
    words = (F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(SKETCH_BITS // 64))
    return reduce(Column.__add__, words)


def _band_keys(signature: np.ndarray) -> np.ndarray:
    bands = signature.reshape(len(signature), BANDS, BAND_HASHES).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for place in range(BAND_HASHES):
        keys = _mixed(keys * _PRIMES[2] + bands[:, :, place])
    return keys.astype(np.int64)


def least_matches(miss: float = MISS) -> list[int]:
    """Fewest equal hashes among the first 32, 64, ... that leave a pair a
    chance of ``miss`` or more to reach the similarity.

    With a uniform prior and m of n hashes equal, the similarity is at least s
    with the probability that n + 1 draws of chance s succeed m times at most.
    """
    s, fewest = SIMILAR_PERCENT / 100, []
    for n in range(BATCH_HASHES, BANDS * BAND_HASHES + 1, BATCH_HASHES):
        chance, m = (1 - s) ** (n + 1), 0
        while chance < miss:
            m += 1
            chance += math.comb(n + 1, m) * s ** m * (1 - s) ** (n + 1 - m)
        fewest.append(m)
    return fewest


def _compared(pairs: DataFrame, sets: DataFrame, measure_all: bool) -> DataFrame:
    """(a, b, common, similar) of the pairs (a, b): shingles in common and
    whether they reach the similarity.

    Pairs that their signatures rule out are left out, or with ``measure_all``
    counted but not called similar.
    """
    fewest = least_matches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(first, COMPARED_PAIRS) for whole in batches
                      for first in range(0, whole.num_rows, COMPARED_PAIRS)):
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(len(batch), -1)
                           for c in ("signature_a", "signature_b"))
            likely, matches = np.arange(len(batch)), np.zeros(len(batch), int)
            for number, least in enumerate(fewest):
                part = slice(number * BATCH_HASHES, (number + 1) * BATCH_HASHES)
                matches[likely] += (left[likely, part] == right[likely, part]).sum(1)
                likely = likely[matches[likely] >= least]
            similar = np.isin(np.arange(len(batch)), likely)
            if not measure_all:
                batch, similar = batch.take(pa.array(likely)), similar[likely]
            common, union = np.zeros((2, len(batch)), np.int64)
            for row, (a, b) in enumerate(zip(batch.column("shingles_a"), batch.column("shingles_b"))):
                a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                common[row] = len(np.intersect1d(a, b, assume_unique=True))
                union[row] = len(a) + len(b) - common[row]
            similar &= 100 * common >= SIMILAR_PERCENT * union
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(common), pa.array(similar)],
                names=["a", "b", "common", "similar"])

    ends = store_table(pairs.select(F.explode(F.array("a", "b")).alias("end")).distinct(), "ends")
    sets = _chosen(sets, "id", ends, "end")

    def side(name: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), F.col("signature").alias("signature_" + name),
                           F.col("shingles").alias("shingles_" + name))

    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .mapInArrow(compare, "a bigint, b bigint, common bigint, similar boolean"))


def _chosen(rows: DataFrame, key: str, ids: DataFrame, name: str) -> DataFrame:
    """The rows whose key is among the distinct ``ids``, which are sent to all
    tasks if they are few, so that ``rows`` needn't be shuffled."""
    if ids.count() <= SENT_IDS:
        ids = F.broadcast(ids)
    return rows.join(ids, F.col(key) == F.col(name), "left_semi")


def _linked(buckets: DataFrame, sets: DataFrame) -> DataFrame | None:
    """(node, component) of the documents that are similar to another one.

    ``buckets`` has (key, id, size) of all buckets with two documents or more.
    In the first round each bucket's smallest id is compared with all others.
    What they have in common with it then bounds what two of them can have in
    common: no more than the smaller share of the first's shingles and the
    smaller number of other ones. Their parity sketches bound in how many
    shingles they differ. Pairs that can't be similar are left out.
    """
    links, labels, leaders = None, None, 1
    buckets = buckets.withColumn("common", F.col("size"))
    while True:
        members = buckets.withColumn("component", F.col("id"))
        if labels is not None:
            members = (buckets.join(labels, F.col("id") == F.col("node"), "left")
                       .withColumn("component", F.coalesce("component", "id")).drop("node"))
        heads = (members.groupBy("key").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("n"),
                                            F.min("component").alias("low"), F.max("component").alias("high"))
                 .where("low <> high").select("key", "head", "n"))
        leads = ((F.col("id") == F.col("head"))
                 | (F.pmod(F.xxhash64("key", "id"), F.col("n")) < leaders - 1))
        members = store_table(members.join(heads, "key").withColumn("leads", leads), "members")
        if members.isEmpty():
            return labels
        first = members.where("leads").select("key", *[F.col(c).alias("_" + c) for c in members.columns
                                                       if c not in ("key", "head", "n", "leads")])
        most = (F.least("common", "_common")
                + F.least(F.col("size") - F.col("common"), F.col("_size") - F.col("_common")))
        sizes = F.col("size") + F.col("_size")
        possible = (100 + SIMILAR_PERCENT) * most >= SIMILAR_PERCENT * sizes
        if leaders > 1:
            possible &= ((100 + SIMILAR_PERCENT) * _differing_bits("sketch", "_sketch")
                         <= (100 - SIMILAR_PERCENT) * sizes)
        apart = F.col("component") != F.col("_component")
        pairs = store_table(members.join(first, "key").where(apart & (possible | F.lit(leaders == 1)))
                            .select(F.least("id", "_id").alias("a"), F.greatest("id", "_id").alias("b"))
                            .distinct(), "pairs")
        compared = store_table(_compared(pairs, sets, measure_all=leaders == 1), "compared")
        new = compared.where("similar").select("a", "b")
        if not new.isEmpty():
            links = new if links is None else links.union(new)
            labels = smallest_reachable(links)
        buckets = members.where("not leads")
        if leaders == 1:
            shared = compared.select("a", "b", F.col("common").alias("_common"))
            buckets = (buckets.join(shared, (F.col("head") == F.col("a")) & (F.col("id") == F.col("b")))
                       .withColumn("common", F.col("_common")).join(sets.select("id", "sketch"), "id"))
        buckets = buckets.select("key", "id", "size", "common", "sketch")
        leaders *= MORE_LEADERS


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Two documents are linked if they share 80 % or more of their distinct
    shingles; component_id is the smallest doc_id that links lead to, and
    kept marks that document. NULL, empty and blank texts have no shingles and
    no links. Rows that repeat a doc_id count as one document. Documents
    without a doc_id have no component and are kept. ``docs`` needs doc_id and
    text.
    """
    spark = docs.sparkSession

    def described(texts: list[bytes]) -> list:
        sets = [shingle_set(text, shingle_words) for text in texts]
        full = [i for i, s in enumerate(sets) if len(s)]
        keys: list = [[]] * len(sets)
        for i, row in zip(full, _band_keys(signatures([sets[i] for i in full])) if full else []):
            keys[i] = row
        return [[len(s) for s in sets], [xxh3_128_digest(s.tobytes()) for s in sets], keys]

    def compared(texts: list[bytes]) -> list:
        sets = [shingle_set(text, shingle_words) for text in texts]
        return [[s.tobytes() for s in signatures(sets)], [s.tobytes() for s in sets], [parity_sketch(s) for s in sets]]

    found = store_table(with_text_features(docs, ["doc_id"], StructType([
        StructField("n_shingles", LongType()), StructField("same", BinaryType()),
        StructField("bands", ArrayType(LongType()))]), described), "shingled")
    # Documents with equal sets are one from here on.
    distinct = store_table(found.where("n_shingles > 0 and doc_id is not null").groupBy("same")
                           .agg(F.min("doc_id").alias("id")), "distinct")
    rows = (found.join(distinct.select("id"), F.col("doc_id") == F.col("id"))
            .select("id", F.col("n_shingles").alias("size"), F.explode("bands").alias("key")).distinct())
    rows = store_table(rows, "bands")
    shared = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    buckets = store_table(rows.join(shared, "key"), "buckets")
    candidates = store_table(buckets.select("id").distinct(), "candidates")
    texts = (_chosen(docs.select("doc_id", "text"), "doc_id", candidates, "id")
             .withColumnRenamed("doc_id", "id"))
    sets = store_table(with_text_features(texts, ["id"], StructType([
        StructField("signature", BinaryType()), StructField("shingles", BinaryType()),
        StructField("sketch", ArrayType(LongType()))]), compared)
        .dropDuplicates(["id"]), "sets")
    labels = _linked(buckets, sets)
    component = F.col("id")
    if labels is not None:
        distinct = distinct.join(labels, F.col("id") == F.col("node"), "left")
        component = F.coalesce("component", "id")
    groups = distinct.select("same", component.alias("_component"))
    return (found.join(groups, "same", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def distinct_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` without near duplicates, columns unchanged.

    One document of each group stays, and one row of those that repeat its
    doc_id. Documents without a doc_id all stay.
    """
    kept = store_table(near_duplicate_groups(docs, shingle_words).where("kept and doc_id is not null")
                       .groupBy(F.col("doc_id").alias("_kept")).agg(F.count(F.lit(1)).alias("_n")), "kept")
    single = docs.join(kept.where("_n = 1"), F.col("doc_id") == F.col("_kept"), "left_semi")
    repeated = _chosen(docs, "doc_id", kept.where("_n > 1").select("_kept"), "_kept")
    return single.union(repeated.dropDuplicates(["doc_id"])).union(docs.where(F.col("doc_id").isNull()))


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of two words."""
    return near_duplicate_groups(read_documents(spark, base_dir), shingle_words=2)
