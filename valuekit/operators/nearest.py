"""The nearest other rows of every row in the plane, without comparing all pairs.

Rows are dealt into strips along x at approximate quantiles. A strip is searched for its own rows first. That tells
how far the nearest can be, and a row goes only to those other strips that its circle reaches. Within a strip, rows
are in order of y, so a circle meets one stretch of them. Of rows at one place only the first few can be near any
other, so a place with very many rows counts as one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuekit.operators.joins import checked_broadcast
from valuekit.workspace import Workspace

#: Places of a strip that are compared with each other to begin with. Where rows lie evenly, they fill a square.
BLOCK_ROWS = 250
#: Most strips of a group; they grow wider beyond its square times BLOCK_ROWS rows.
MOST_CUTS = 1000
#: Distances held at once by a task.
DISTANCES = 250_000
NEAR = "array<struct<distance: double, id: bigint, value: double>>"


def _search(places: pa.Table, rows: pa.Table, keys: list[str], count: int) -> pa.Table:
    """``near`` of each place: the ``count`` nearest of the ``rows`` within its ``reach``, ties to the smaller id.

    ``reach`` becomes the distance of the last one, or infinite if there are fewer. Places without any are left out.
    """
    rows = rows.sort_by("y")
    px, py, reach = (places[c].to_numpy() for c in ["x", "y", "reach"])
    x, y, ids = (rows[c].to_numpy() for c in ["x", "y", "id"])
    wide = _widened(reach, np.abs(py))
    first = np.searchsorted(y, py - wide)
    sizes = np.searchsorted(y, py + wide, side="right") - first
    ends = np.cumsum(sizes)
    which, chosen, far = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
    at = 0
    while at < len(px):
        done = ends[at] - sizes[at]
        to = max(at + 1, int(np.searchsorted(ends, done + DISTANCES, side="right")))
        place = np.repeat(np.arange(at, to), sizes[at:to])
        row = np.arange(done, ends[to - 1]) + np.repeat((first - ends + sizes)[at:to], sizes[at:to])
        apart = np.sqrt((px[place] - x[row]) ** 2 + (py[place] - y[row]) ** 2)
        close = apart <= reach[place]
        place, row, apart = place[close], row[close], apart[close]
        order = np.lexsort((ids[row], apart, place))
        order = order[np.arange(len(order)) - np.searchsorted(place, place) < count]
        which.append(place[order])
        chosen.append(row[order])
        far.append(apart[order])
        at = to
    far, found = np.concatenate(far), rows.select(["id", "value"]).take(pa.array(np.concatenate(chosen)))
    near = pa.StructArray.from_arrays(
        [pa.array(far), found["id"].combine_chunks(), found["value"].combine_chunks()], ["distance", "id", "value"]
    )
    which, sizes = np.unique(np.concatenate(which), return_counts=True)
    ends = np.cumsum(sizes)
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), near)
    reach = np.where(sizes == count, far[ends - 1], np.inf)
    return places.select(keys).take(pa.array(which)).append_column("reach", pa.array(reach)).append_column("near", lists)


def _search_own(rows: pa.Table, keys: list[str], count: int, block_rows: int) -> pa.Table:
    """:func:`_search` of a strip for all its own places."""
    places = rows.select(keys).group_by(keys).aggregate([]).sort_by("y")
    x, y = (places[c].to_numpy() for c in "xy")
    reach = np.full(len(x), np.inf)
    # The nearest rows are no farther than the nearest of a few places at about the same y.
    for block in np.array_split(np.arange(len(x)), max(1, len(x) // block_rows)):
        if len(block) >= count:
            apart = np.sqrt((x[block, None] - x[block]) ** 2 + (y[block, None] - y[block]) ** 2)
            reach[block] = np.partition(apart, count - 1, axis=1)[:, count - 1]
    return _search(places.append_column("reach", pa.array(reach)), rows, keys, count)


def _widened(reach, size):
    """A little more than ``reach``, so that rounding hides no row on the circle; numbers or columns."""
    return reach * (1 + 1e-9) + size * 1e-12


def _strips(points: DataFrame, groups: list[str], block_rows: int) -> DataFrame:
    """Per group, ``cuts`` of x into strips of about equal shares, as many as squares of ``block_rows`` rows lie side by side."""
    grid = F.percentile_approx("x", [i / MOST_CUTS for i in range(1, MOST_CUTS)], 10 * MOST_CUTS)
    counted = points.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), grid.alias("grid"))
    counted = counted.withColumn("parts", F.least(F.lit(MOST_CUTS), F.ceil(F.sqrt(F.col("n") / block_rows))).cast("int"))
    spread = F.transform(
        F.sequence(F.lit(1), F.col("parts") - 1), lambda i: F.element_at("grid", F.floor(i * MOST_CUTS / F.col("parts")).cast("int"))
    )
    cuts = F.when(F.col("parts") > 1, F.array_distinct(spread)).otherwise(F.array().cast("array<double>"))
    return counted.select(*groups, cuts.alias("cuts"))


def _place(cuts: str, value: Column) -> Column:
    """How many of the ordered ``cuts`` are no greater than ``value``, found by halving."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(MOST_CUTS.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(cuts, at + step - 1) <= value, at + step).otherwise(at))


def nearest_rows(points: DataFrame, groups: list[str], k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``points`` with ``near``: the ``k`` nearest other rows of the same group, nearest first, ties to the smaller id.

    ``points`` has ``groups`` (never null), ``id`` (long, unique in its group), ``x``, ``y`` (finite) and ``value``
    (double). ``near`` lists (distance, id, value); all other rows if there are fewer, and none for a single row.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    work = Workspace(points.sparkSession)
    place, strip = [*groups, "x", "y"], [*groups, "strip"]
    strips = checked_broadcast(_strips(points, groups, block_rows))
    # One more than k, because a row finds itself too.
    ranked = points.select(*place, "id", "value").withColumn("at", F.row_number().over(Window.partitionBy(*place).orderBy("id")))
    dealt = ranked.where(F.col("at") <= k + 1).drop("at").join(strips, groups).withColumn("strip", _place("cuts", F.col("x"))).drop("cuts")
    rows = work.write_parquet(dealt, "nearest_rows_in_strips")

    keys = [*strip, "x", "y"]
    schema = ", ".join(f"`{c}` {kind}" for c, kind in rows.select(*keys).dtypes) + f", reach double, near {NEAR}"
    # Few bytes but much work: a stated number of partitions keeps small strips from being put into one task.
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_strip = lambda table: table.repartition(tasks, *strip).groupBy(*strip)
    own = work.write_parquet(
        by_strip(rows).applyInArrow(lambda rows: _search_own(rows, keys, k + 1, block_rows), schema), "nearest_in_own_strip"
    )
    wide = _widened(F.col("reach"), F.abs("x"))
    reached = F.sequence(_place("cuts", F.col("x") - wide), _place("cuts", F.col("x") + wide))
    spread = own.drop("near").withColumnRenamed("strip", "own_strip").join(strips, groups).withColumn("strip", F.explode(reached))
    sent = spread.where("strip <> own_strip").select(*keys, "reach")
    other = by_strip(sent).cogroup(by_strip(rows)).applyInArrow(lambda places, rows: _search(places, rows, keys, k + 1), schema)

    found = own.select(*place, "near").unionByName(other.select(*place, "near")).groupBy(*place).agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, k + 1).alias("near")
    )
    others = F.slice(F.filter("near", lambda row: row["id"] != F.col("id")), 1, k)
    return points.join(found, place).withColumn("near", others)
