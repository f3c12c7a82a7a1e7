"""Every body of a snapshot against every other, computed on arrays inside the tasks.

Spark brings the bodies of a group together, a large group cut into tiles
whose pairs go to tasks of their own. A task compares them as arrays and returns
one row per body, so pairs are never rows: nothing that grows with their number
is sorted, shuffled or stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravtab.functions.columns import POSITION, all_not_null
from gravtab.session import store_table

# A task compares so many pairs at a time, to stay in the processor's cache.
BLOCK_PAIRS = 1 << 15
Columns = dict[str, np.ndarray]


def large_groups(bodies: DataFrame, keys: Sequence[str], tile_rows: int) -> DataFrame:
    """keys and _b, the number of tiles, of groups with more than ``tile_rows`` bodies."""
    return (bodies.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > tile_rows)
            .select(*keys, F.ceil(F.col("_n") / F.lit(tile_rows)).cast("int").alias("_b")))


def by_size(bodies: DataFrame, keys: Sequence[str], tile_rows: int) -> tuple[DataFrame, DataFrame | None]:
    """Bodies of groups that fit a tile, and those of larger groups if there are any."""
    bodies = bodies.where(all_not_null([*keys, "id"]))
    large = store_table(large_groups(bodies, keys, tile_rows), "large-groups")
    if large.isEmpty():
        return bodies, None
    return tuple(bodies.join(F.broadcast(large.drop("_b")), list(keys), kind) for kind in ("left_anti", "left_semi"))


def _changes(column: pa.Array) -> np.ndarray:
    """Whether each value but the first differs from the one before; NaN equals NaN."""
    if pa.types.is_floating(column.type):
        values = column.to_numpy(zero_copy_only=False)
        return (values[1:] != values[:-1]) & ~(np.isnan(values[1:]) & np.isnan(values[:-1]))
    return pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)


def whole_groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Sorted rows cut where the first ``n_keys`` columns change: batches of
    whole groups, each with the places where its groups start and its length."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        # Rows of an unfinished group are put together once it ends.
        joint = pa.concat_batches([held[-1].slice(held[-1].num_rows - 1), batch]) if held else batch
        changed = np.logical_or.reduce([_changes(joint.column(c)) for c in range(n_keys)])
        starts = np.flatnonzero(changed) + (0 if held else 1)
        if not len(starts):
            held.append(batch)
            continue
        done = pa.concat_batches([*held, batch.slice(0, starts[-1])])
        before = done.num_rows - starts[-1]
        if done.num_rows:
            yield done, np.unique(np.r_[0, starts + before])
        held = [batch.slice(starts[-1])]
    if held:
        last = pa.concat_batches(held)
        yield last, np.array([0, last.num_rows])


def blocks(firsts: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bodies, others) for groups of ``size`` rows that start at ``firsts``:
    places of the rows, one line per group."""
    groups, rows = (max(1, BLOCK_PAIRS // n) for n in (size * size, size))
    for g in range(0, len(firsts), groups):
        others = firsts[g:g + groups, None] + np.arange(size)
        for first in range(0, size, rows):
            yield others[:, first:first + rows], others


def _tile_blocks(starts: np.ndarray, c: Columns) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    firsts, sizes = starts[:-1], np.diff(starts)
    one_tile = c["_low"][firsts] == c["_high"][firsts]
    for size in np.unique(sizes[one_tile]):
        if size > 1:
            yield from blocks(firsts[one_tile & (sizes == size)], int(size))
    for first, size in zip(firsts[~one_tile], sizes[~one_tile]):
        places = np.arange(first, first + size)
        low = c["_tile"][places] == c["_low"][first]
        for bodies, others in ((places[low], places[~low]), (places[~low], places[low])):
            rows = max(1, BLOCK_PAIRS // max(1, len(others)))
            for at in range(0, len(bodies) if len(others) else 0, rows):
                yield bodies[None, at:at + rows], others[None]


def separation(c: Columns, bodies: np.ndarray, others: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Position of each body minus that of each other one, and the distance. Both are
    0 between rows of the same id."""
    d = [c[a][bodies][:, :, None] - c[a][others][:, None, :] for a in POSITION]
    same = np.nonzero(c["id"][bodies][:, :, None] == c["id"][others][:, None, :])
    for axis in d:
        axis[same] = 0.0
    return d, np.sqrt(d[0] * d[0] + d[1] * d[1] + d[2] * d[2])


def over_distance(mass: np.ndarray, dist: np.ndarray, power: np.ndarray) -> np.ndarray:
    """mass / power, a power of the distance; 0 at distance 0."""
    with np.errstate(all="ignore"):
        return np.where(dist == 0, 0.0, mass[:, None, :] / power)


def pull(c: Columns, bodies: np.ndarray, others: np.ndarray) -> list[np.ndarray]:
    """Sum of m (r - r_other) / dist^3 over the others, by axis."""
    d, dist = separation(c, bodies, others)
    weight = over_distance(c["m"][others], dist, dist * dist * dist)
    return [(weight * axis).sum(2) for axis in d]


def meet(bodies: DataFrame, keys: Sequence[str], cols: Sequence[str], results: str,
         compare: Callable[[Columns, np.ndarray, np.ndarray], Sequence[np.ndarray]], *, tile_rows: int) -> DataFrame:
    """keys, id and what ``compare`` finds for every body that has others in its group.

    ``compare`` gets the columns id and ``cols`` as arrays, places of bodies and
    places of others (one line per group), and returns one value per body for
    each column of ``results``, a schema. A body of a group of more than ``tile_rows``
    has one row per tile of the group, to be combined by the caller. Rows
    with a NULL in ``keys`` or id meet nobody.
    """
    keys = list(keys)
    known = bodies.where(all_not_null([*keys, "id"])).select(*keys, "id", *cols)
    # At most one row for every ``tile_rows`` bodies, hence small enough to be sent to all tasks.
    tiled = (known.join(F.broadcast(large_groups(known, keys, tile_rows)), keys, "left")
             .withColumn("_b", F.coalesce("_b", F.lit(1)))
             .withColumn("_tile", F.pmod(F.xxhash64("id"), F.col("_b")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_b") - 1))))
    cell = [*keys, "_low", "_high"]
    met = (tiled.select(*keys, F.least("_tile", "_other").alias("_low"), F.greatest("_tile", "_other").alias("_high"),
                        "_tile", "id", *cols)
           .repartition(*cell).sortWithinPartitions(*cell, "id"))
    types = {f.name: f.dataType.simpleString() for f in known.schema.fields}
    schema = ", ".join([*[f"`{k}` {types[k]}" for k in [*keys, "id"]], results])
    names, n_keys = [*keys, "id", *[r.split()[0] for r in results.split(", ")]], len(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in whole_groups(batches, n_keys + 2):
            c = {name: batch.column(name).to_numpy(zero_copy_only=False)
                 for name in ("_low", "_high", "_tile", "id", *cols)}
            places, found = [], []
            for some, others in _tile_blocks(starts, c):
                places.append(some.ravel())
                found.append([values.ravel() for values in compare(c, some, others)])
            if places:
                rows = batch.select([*keys, "id"]).take(pa.array(np.concatenate(places)))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *[pa.array(np.concatenate(values)) for values in zip(*found)]], names=names)

    return met.mapInArrow(run, schema)
