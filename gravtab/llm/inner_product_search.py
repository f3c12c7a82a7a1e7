"""Exact search for the largest inner products.

Candidates are sorted by length and cut into blocks. An inner product is at
most the product of both lengths, so a query needs only the blocks before the
one where that bound falls below its k-th best score so far. Inside a block,
vectors are rotated to put most of their length into the first components
(SVD of a sample); the partial sum over these plus the product of the
remaining lengths (Cauchy-Schwarz) bounds the score and rules out most pairs.
The rest are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gravtab.session import store_table
from gravtab.sources.tables import read_table

SCALE = 256
EVERY = 50
BEST = 5
BLOCK_ROWS = 4096
QUERY_ROWS = 1024
STEP_ROWS = 512
# The rotation is fitted on so many vectors. It steers the pruning only.
SAMPLE_ROWS = 4096
LEADING = 4


def scaled_integers(vector: str | Column) -> Column:
    """floor(SCALE * x) per component; NULL for a NULL vector and for one with
    a NULL or non-finite component."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~F.coalesce(bad, F.lit(True)), whole)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in enumerate(vectors):
        out[row, :len(vector)] = vector
    return out


def _rotation(sample: np.ndarray) -> np.ndarray:
    _, _, axes = np.linalg.svd(sample.astype(float), full_matrices=True)
    return axes.T


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products; in doubles where they hold every partial sum."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    if largest * queries.shape[1] < 2 ** 53:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


def best_products(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, vectors: np.ndarray,
                  ids: np.ndarray, rotation: np.ndarray, best: int) -> pd.DataFrame:
    """The ``best`` largest products of each query, ties to the smaller id:
    columns query_id, vec_id, score.

    Products below ``floor`` of their query may be left out. ``vectors`` are
    in order of falling length.
    """
    lead = max(1, rotation.shape[0] // LEADING)
    turned_q, turned_v = queries @ rotation, vectors @ rotation
    rest_q = np.linalg.norm(turned_q[:, lead:], axis=1)
    rest_v = np.linalg.norm(turned_v[:, lead:], axis=1)
    length_q = np.linalg.norm(turned_q, axis=1)
    length_v = np.linalg.norm(turned_v, axis=1)
    floor, found = floor.astype(float), []
    for first in range(0, len(vectors), STEP_ROWS):
        part = slice(first, first + STEP_ROWS)
        slack = 1e-9 * (1 + length_q * length_v[first])
        near = np.flatnonzero(length_q * length_v[first] + slack >= floor)
        if not len(near):
            break
        bound = turned_q[near, :lead] @ turned_v[part, :lead].T + np.outer(rest_q[near], rest_v[part])
        possible = bound + slack[near, None] >= floor[near, None]
        near, columns = near[possible.any(1)], np.flatnonzero(possible.any(0)) + first
        scores = _products(queries[near], vectors[columns])
        other = query_ids[near, None] != ids[columns]
        row, column = np.nonzero(other & (scores >= floor[near, None]))
        found.append(np.stack([query_ids[near[row]], ids[columns[column]], scores[row, column]], 1))
        if len(columns) > best:  # one of them may be the query itself
            kth = np.partition(np.where(other, scores, -np.inf), -best, axis=1)[:, -best]
            floor[near] = np.maximum(floor[near], kth)
    pairs = pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 3), np.int64),
                         columns=["query_id", "vec_id", "score"])
    pairs = pairs.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return pairs.groupby("query_id").head(best)


def search(vectors: DataFrame, is_query: Column, best: int = BEST) -> DataFrame:
    """The ``best`` vectors for each query by inner product, all others being
    candidates: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and vector (whole numbers; products must fit in 64
    bits). ``is_query`` marks the queries. Rows without id or vector take no
    part; of rows that share an id the smallest vector counts. Shorter vectors
    are filled up with zeros. Ties go to the smaller vec_id. A query without
    other candidates gets no rows.
    """
    spark = vectors.sparkSession
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    rows = store_table(vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
                       .groupBy("vec_id").agg(F.min("vector").alias("vector"))
                       .withColumn("length", length).withColumn("query", is_query), "vectors")
    width, count = rows.agg(F.max(F.size("vector")), F.count(F.lit(1))).first()
    if not width:
        width = 1
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vector").toPandas()
    rotation = _rotation(_matrix(sample["vector"], width)) if count else np.eye(width)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = pd.concat(list(frames) or [pd.DataFrame(columns=["vec_id", "vector", "length"])])
        frame = frame.sort_values(["length", "vec_id"], ascending=[False, True])
        for first in range(0, len(frame), BLOCK_ROWS):
            part = frame.iloc[first:first + BLOCK_ROWS]
            yield pd.DataFrame({"longest": [part["length"].iloc[0]], "rows": [len(part)],
                                "ids": [part["vec_id"].to_numpy(np.int64).tobytes()],
                                "numbers": [_matrix(part["vector"], width).tobytes()]})

    parts = max(1, -(-count // (4 * BLOCK_ROWS)))
    blocks = store_table(rows.select("vec_id", "vector", "length")
                         .repartitionByRange(parts, F.desc("length"), "vec_id")
                         .mapInPandas(cut, "longest double, rows int, ids binary, numbers binary")
                         .withColumn("block", F.monotonically_increasing_id()), "blocks")
    order = blocks.select("block", "longest").orderBy(F.desc("longest"), "block").toPandas()
    names, longest = order["block"].to_numpy(), order["longest"].to_numpy()
    first = blocks.where(F.col("block") == int(names[0])).first() if len(names) else None

    def unpack(ids: bytes, numbers: bytes) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(ids, np.int64), np.frombuffer(numbers, np.int64).reshape(-1, width)

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Groups of queries, once for each block that they need."""
        top_ids, top = unpack(first["ids"], first["numbers"])
        for frame in frames:
            for at in range(0, len(frame), QUERY_ROWS):
                part = frame.iloc[at:at + QUERY_ROWS]
                ids, queries = part["vec_id"].to_numpy(np.int64), _matrix(part["vector"], width)
                floor = np.full(len(ids), -np.inf)
                start = best_products(queries, ids, floor, top, top_ids, rotation, best)
                scores = start.groupby("query_id")["score"].agg(["min", "size"])
                scores = scores.reindex(ids)
                floor = np.where(scores["size"] == best, scores["min"], -np.inf)
                lengths = part["length"].to_numpy()
                for block, most in zip(names, longest):
                    needs = lengths * most * (1 + 1e-9) >= floor
                    if needs.any():
                        yield pd.DataFrame({"block": [block], "query_ids": [ids[needs].tobytes()],
                                            "queries": [queries[needs].tobytes()],
                                            "floor": [floor[needs].tobytes()]})

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                query_ids, queries = unpack(row.query_ids, row.queries)
                ids, numbers = unpack(row.ids, row.numbers)
                yield best_products(queries, query_ids, np.frombuffer(row.floor), numbers, ids,
                                    rotation, best)

    sent = (rows.where("query").select("vec_id", "vector", "length")
            .mapInPandas(send, "block bigint, query_ids binary, queries binary, floor binary"))
    found = (sent.join(blocks.select("block", "ids", "numbers"), "block")
             .mapInPandas(score, "query_id bigint, vec_id bigint, score bigint"))
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= best)
            .select("query_id", "rank", "vec_id", "score"))


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best matches of every EVERY-th embedding among all embeddings."""
    vectors = read_table(spark, base_dir, "embeddings").select(
        "vec_id", scaled_integers("embedding").alias("vector"))
    return search(vectors, F.col("vec_id") % EVERY == 0)
