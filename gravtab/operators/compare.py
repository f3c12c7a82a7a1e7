"""Element-wise arithmetic and error metrics between two keyed tables.

Both sides are joined once on their key columns; metrics are one grouped
aggregation over the joined rows. Inner-join semantics (keys on one side only
are ignored) are the default, and ``unmatched_counts`` reports what that join
drops so that the silent loss is visible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravtab.functions.columns import safe_div

_OPS = {
    "+": lambda a, b: a + b,
    "-": lambda a, b: a - b,
    "*": lambda a, b: a * b,
    "/": lambda a, b: F.try_divide(a, b),
}


def _paired(left: DataFrame, right: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    l_ = left.select(*keys, *[F.col(c).alias("_l_" + c) for c in cols])
    r_ = right.select(*keys, *[F.col(c).alias("_r_" + c) for c in cols])
    return l_.join(r_, on=list(keys))


def elementwise(left: DataFrame, right: DataFrame, keys: Sequence[str], op: str,
                cols: Sequence[str], names: dict[str, str] | None = None) -> DataFrame:
    """Per matched key, ``left.c op right.c`` for each column; division by 0
    gives NULL. ``names`` maps a column to its output name (default: same)."""
    f = _OPS[op]
    names = names or {}
    p = _paired(left, right, keys, cols)
    return p.select(*keys, *[f(F.col("_l_" + c), F.col("_r_" + c)).alias(names.get(c, c))
                             for c in cols])


def elementwise_with_sides(left: DataFrame, right: DataFrame, keys: Sequence[str], ops: Sequence[str],
                           cols: Sequence[str]) -> DataFrame:
    """Per op and key of either table: op, keys, side (both, left or right) and
    ``left.c op right.c`` of each column; NULL where a side is missing, a value
    is NULL or a divisor is 0. The tables are joined once for all ops."""
    l_ = left.select(*keys, F.lit(True).alias("_l"), *[F.col(c).alias("_l_" + c) for c in cols])
    r_ = right.select(*keys, F.lit(True).alias("_r"), *[F.col(c).alias("_r_" + c) for c in cols])
    side = F.when(F.col("_r").isNull(), "left").when(F.col("_l").isNull(), "right").otherwise("both")
    values = F.array(*[F.struct(F.lit(op).alias("op"), *[
        _OPS[op](F.col("_l_" + c), F.col("_r_" + c)).alias(c) for c in cols]) for op in ops])
    return (l_.join(r_, on=list(keys), how="full")
            .select(*keys, side.alias("side"), F.inline(values))
            .select("op", *keys, "side", *cols))


def abs_diff(left: DataFrame, right: DataFrame, keys: Sequence[str], cols: Sequence[str],
             prefix: str = "d_") -> DataFrame:
    """|left - right| per matched key and column, NULL when either side is NULL."""
    p = _paired(left, right, keys, cols)
    return p.select(*keys, *[F.abs(F.col("_l_" + c) - F.col("_r_" + c)).alias(prefix + c)
                             for c in cols])


def total_abs_error(left: DataFrame, right: DataFrame, keys: Sequence[str],
                    group: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per group: matched rows and the sum of |left - right| over them and all
    columns, NULL terms skipped."""
    p = _paired(left, right, keys, cols)
    terms = [F.coalesce(F.abs(F.col("_l_" + c) - F.col("_r_" + c)), F.lit(0.0)) for c in cols]
    row_sum: Column = terms[0]
    for t in terms[1:]:
        row_sum = row_sum + t
    return p.groupBy(*group).agg(F.count(F.lit(1)).alias("n_matched"),
                                 F.sum(row_sum).alias("total_abs_error"))


def mean_squared_error(left: DataFrame, right: DataFrame, keys: Sequence[str],
                       group: Sequence[str], cols: Sequence[str], root: bool = False) -> DataFrame:
    """Per group and column: sum of squared differences over rows where both
    sides are non-null, divided by all matched rows (NULL pairs count in n).
    ``root=True`` gives the root mean squared error (columns rmse_c)."""
    p = _paired(left, right, keys, cols)
    sq = {c: (F.col("_l_" + c) - F.col("_r_" + c)) * (F.col("_l_" + c) - F.col("_r_" + c)) for c in cols}
    s = p.groupBy(*group).agg(F.count(F.lit(1)).alias("n_matched"),
                              *[F.sum(sq[c]).alias("_s" + c) for c in cols])
    prefix = "rmse_" if root else "mse_"
    out = []
    for c in cols:
        v = F.col("_s" + c) / F.col("n_matched")
        out.append((F.sqrt(v) if root else v).alias(prefix + c))
    return s.select(*group, "n_matched", *out)


def unmatched_counts(left_keys: DataFrame, right_keys: DataFrame, keys: Sequence[str],
                     group: Sequence[str]) -> DataFrame:
    """Per group: keys on the left, on the right, on one side only, matched.
    Inputs are distinct key rows."""
    l_ = left_keys.select(*keys).distinct().withColumn("_l", F.lit(1))
    r_ = right_keys.select(*keys).distinct().withColumn("_r", F.lit(1))
    j = l_.join(r_, on=list(keys), how="full")
    return j.groupBy(*group).agg(
        F.count("_l").alias("n_left"), F.count("_r").alias("n_right"),
        F.count(F.when(F.col("_r").isNull(), 1)).alias("n_only_left"),
        F.count(F.when(F.col("_l").isNull(), 1)).alias("n_only_right"),
        F.count(F.when(F.col("_l").isNotNull() & F.col("_r").isNotNull(), 1)).alias("n_matched"))


def ratio(left: DataFrame, right: DataFrame, keys: Sequence[str], cols: Sequence[str],
          prefix: str = "r_") -> DataFrame:
    """left / right per matched key and column; NULL for NULL or zero divisor."""
    p = _paired(left, right, keys, cols)
    return p.select(*keys, *[safe_div(F.col("_l_" + c), F.col("_r_" + c)).alias(prefix + c)
                             for c in cols])
