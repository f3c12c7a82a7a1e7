"""Sources mixed to target weights by Sainte-Lague apportionment.

The mix consists of equal blocks of words. Each block goes to the source with
the highest quotient target / (2 * blocks so far + 1), which gives every
shard of the mix a whole number of blocks per source. A source fills its
blocks from its documents in a seeded order, from the start again when it is
used up, so nearly all documents are taken whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gravtab.llm.corpus import WORD, count_words, read_documents, running_start
from gravtab.session import store_table

BLOCK_WORDS = 32
SHARDS = 8
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   share: float = SHARE, repeats: int = MOST_REPEATS) -> DataFrame:
    """Words each source should give: (source, source_size) gains ``target``.

    Sources in code point order, NULL last, get the weights in turn and divide
    ``share`` times all words by weight. None gives more than ``repeats``
    times its size; what it can't give is shared again by weight. So a target
    is min(repeats * size, level * weight), and the level is the largest of
    the levels that remain after the sources scarcest for their weight are
    filled one by one. Works on one row per source.
    """
    everything = Window.partitionBy()
    place = Window.orderBy(F.col("source").asc_nulls_last())
    scarce = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    before = scarce.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(place) - 1, F.lit(len(weights))) + 1).cast("int"))
    most = F.col("source_size") * F.lit(float(repeats))
    level = ((F.lit(share) * F.sum("source_size").over(everything)
              - F.coalesce(F.sum(most).over(before), F.lit(0.0)))
             / (F.sum("_weight").over(everything)
                - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))))
    return (sizes.withColumn("_weight", weight)
            .withColumn("_ratio", most / F.col("_weight"))
            .withColumn("_level", level)
            .withColumn("target", F.least(most, F.max("_level").over(everything) * F.col("_weight")))
            .drop("_weight", "_ratio", "_level"))


def block_quotas(targets: DataFrame, block_words: int = BLOCK_WORDS,
                 shards: int = SHARDS) -> DataFrame:
    """Blocks per source after each shard: ``targets`` gains ``quotas``, an
    array of the running number of blocks after shard 1, 2, ... ``shards``.

    After M blocks a source has its target's share of M rounded, give or take
    half a block for each source in all. Only quotients within that range are
    written out and ranked, about three rows per source and shard.
    """
    everything = Window.partitionBy("_shard")
    total, n = F.sum("target").over(everything), F.count(F.lit(1)).over(everything)
    fraction = F.when(total > 0, F.col("target") / total).otherwise(0.0)
    plan = (targets.withColumn("_shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
            .withColumn("_seats", F.round(total / block_words * F.col("_shard") / shards).cast("bigint"))
            .withColumn("_sure", F.greatest(F.lit(0), F.floor(fraction * (F.col("_seats") - n / 2 - 1))))
            .withColumn("_most", F.ceil(fraction * (F.col("_seats") + n / 2 + 1)) + 1)
            .withColumn("_open", F.col("_seats") - F.sum("_sure").over(everything)))
    quotient = F.col("target") / (2 * F.col("_seat") + 1)
    best = Window.partitionBy("_shard").orderBy(F.desc("_quotient"), F.col("source").asc_nulls_last(), "_seat")
    won = (plan.withColumn("_seat", F.explode(F.sequence("_sure", "_most")))
           .withColumn("_quotient", quotient)
           .withColumn("_won", (F.row_number().over(best) <= F.col("_open")).cast("bigint"))
           .groupBy(*targets.columns, "_shard").agg((F.first("_sure") + F.sum("_won")).alias("_blocks")))
    return (won.groupBy(*targets.columns)
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("_shard", "_blocks"))),
                             lambda x: x["_blocks"]).alias("quotas")))


def _order(seed: int) -> Column:
    """The place of a document in the seeded order of its source."""
    return F.xxhash64(F.lit(seed), "doc_id", F.crc32(F.coalesce("text", F.lit(""))))


def _taken_words(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                 block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """The columns of ``mix_sources``, and how the taken words come about: each document is
    taken whole ``_rounds`` times, and ``_part`` of its words once more."""
    rows = store_table(docs.select(
        "doc_id", "source", count_words("text").alias("size"),
        _order(seed).alias("order_hash")), "mix")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    quotas = block_quotas(source_targets(sizes, weights, share), block_words, shards)
    quotas = quotas.withColumnRenamed("source", "_source")
    streamed = running_start(rows, "order_hash", "size", "_start", groups=["source"], ties=["doc_id"])
    quota = F.least(F.element_at("quotas", -1) * block_words, MOST_REPEATS * F.col("source_size"))
    rounds = F.when(F.col("source_size") > 0, F.floor(quota / F.col("source_size"))).otherwise(0)
    part = F.greatest(F.lit(0), F.least(F.col("size"), quota - rounds * F.col("source_size") - F.col("_start")))
    shard = F.size(F.filter("quotas", lambda q: q * block_words <= F.col("_start")))
    return (streamed.join(quotas, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_rounds", rounds).withColumn("_part", part)
            .withColumn("taken", (F.col("_rounds") * F.col("size") + F.col("_part")).cast("bigint"))
            .withColumn("shard", F.when(F.col("taken") > 0, F.least(shard, F.lit(shards - 1))))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "shard",
                    "order_hash", "_rounds", "_part"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` needs doc_id, text and source. Returns doc_id, source, size
    (words; NULL text: 0), source_size, target, taken (words, repeats counted),
    shard (of the first word taken; NULL if none is) and order_hash. A source's taken
    words differ from its target by a block or two, and no document is taken
    more than twice. Equal seeds give equal results; fully equal rows may
    swap their taken words. Documents without words take none.
    """
    return _taken_words(docs, weights, share, block_words, shards, seed).drop("_rounds", "_part")


def _first_words(text: str, n: Column) -> Column:
    """The first n words of a text, joined by spaces."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lit(1), n), " ")


def mixed_documents(docs: DataFrame, seed: int = 0, **settings) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: one row for
    each time a document is taken, cut to its first words where only a part
    is. Documents without words, which weigh nothing, stay as they are.

    ``docs`` needs doc_id, text and source; settings as in ``mix_sources``.
    Fully equal rows are all taken alike. A source is taken whole ``_rounds``
    times and then once more up to its last document in the seeded order, so
    one row per source tells what becomes of every text, and no text is moved.
    """
    def place(order_hash: Column) -> Column:
        # Hashes are ordered as unsigned numbers.
        return order_hash.bitwiseXOR(F.lit(-2 ** 63))

    last = F.struct(place(F.col("order_hash")).alias("place"), F.col("_part").alias("words"), "size")
    ends = store_table(_taken_words(docs, seed=seed, **settings).where("size > 0")
                       .groupBy(F.col("source").alias("_source"))
                       .agg(F.max("_rounds").cast("int").alias("_rounds"),
                            F.max(F.when(F.col("_part") > 0, last)).alias("_last")), "mix-ends")
    has_words = F.coalesce(F.col("text").rlike(WORD), F.lit(False))
    once_more = F.coalesce(F.col("_place") <= F.col("_last.place"), F.lit(False))
    times = F.when(has_words, F.col("_rounds") + once_more.cast("int")).otherwise(1)
    copies = (docs.withColumn("_place", place(_order(seed)))
              .join(ends, F.col("source").eqNullSafe(F.col("_source")), "left")
              .withColumn("_times", times).where("_times > 0")
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))))
    is_cut = (has_words & (F.col("_copy") > F.col("_rounds")) & (F.col("_place") == F.col("_last.place"))
              & (F.col("_last.words") < F.col("_last.size")))
    text = F.when(is_cut, _first_words("text", F.col("_last.words").cast("int"))).otherwise(F.col("text"))
    return copies.withColumn("text", text).select(*docs.columns)


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that a mix of all sources takes."""
    return mix_sources(read_documents(spark, base_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "shard")
