"""Vector and null-handling column expressions.

States are kept as scalar columns (x, y, z, vx, vy, vz, m) rather than arrays
so that every expression stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITION = ("x", "y", "z")
VELOCITY = ("vx", "vy", "vz")
STATE = POSITION + VELOCITY + ("m",)
SNAPSHOT_KEYS = ("run_id", "t")


def col(name: str) -> Column:
    return F.col(name)


def all_not_null(names: Iterable[str]) -> Column:
    """True when none of the named columns is NULL."""
    cond = None
    for n in names:
        c = F.col(n).isNotNull()
        cond = c if cond is None else cond & c
    return cond if cond is not None else F.lit(True)


def square_sum(*cols: Column) -> Column:
    """c1*c1 + c2*c2 + ... evaluated left to right."""
    total = None
    for c in cols:
        term = c * c
        total = term if total is None else total + term
    return total


def norm3(a: Column, b: Column, c: Column) -> Column:
    return F.sqrt(square_sum(a, b, c))


def distance(prefix_a: str = "", prefix_b: str = "", suffix_b: str = "_other") -> Column:
    """Euclidean distance between (x, y, z) and (x_other, y_other, z_other)."""
    return norm3(*(F.col(prefix_a + a) - F.col(prefix_b + a + suffix_b) for a in POSITION))


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never raises under ANSI mode)."""
    return F.try_divide(num, den)


def finite(c: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
