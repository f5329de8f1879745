"""Spatial joins on the sphere without cross joins.

Points are placed in a 3D grid over their earth-centred coordinates (metres).
Any two points within chord distance ``s`` lie in neighbouring cells of a grid
of side ``s``, so candidate pairs come from an equi-join on cell ids, followed
by an exact great-circle filter.  This is exact everywhere on the sphere (no
special cases at the poles or the date line).

* ``nearest`` searches grids of growing side; a query is settled at the first
  level whose covered radius already holds its best candidate, so dense areas
  finish at the first level and only isolated points go further.
* ``proximity_edges`` links points at most a given distance apart: points
  sharing a fine cell are all within range, so they are linked as a star to
  the cell's smallest id instead of pairwise.
* ``pairs_within`` lists all pairs within a distance.
* ``connected_components`` labels each vertex with the smallest id of its
  component by merging neighbours until no link is left; the links of each
  round are checkpointed to the shared checkpoint folder, which keeps the plan
  short and lets a lost executor recompute only the last round.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_M, arc_for_chord, chord_for_arc, haversine_m, unit_xyz
from ..session import materialize


def with_xyz(df: DataFrame, lat: str, lon: str) -> DataFrame:
    x, y, z = unit_xyz(F.col(lat), F.col(lon))
    return df.withColumn("__x", x).withColumn("__y", y).withColumn("__z", z)


def _cells(side: float, prefix: str = "__c") -> list:
    return [F.floor(F.col(c) / side).cast("long").alias(f"{prefix}{axis}")
            for c, axis in (("__x", "x"), ("__y", "y"), ("__z", "z"))]


def _neighbour_offsets(reach: int, forward_only: bool = False):
    offsets = [o for o in itertools.product(range(-reach, reach + 1), repeat=3)]
    if forward_only:
        offsets = [o for o in offsets if o > (0, 0, 0)]
    return offsets


def _probe(df: DataFrame, side: float, reach: int, forward_only: bool = False) -> DataFrame:
    """Each point copied into the cells within ``reach`` of its own."""
    offsets = F.array(*[F.array(*[F.lit(v) for v in o]) for o in _neighbour_offsets(reach, forward_only)])
    staged = df.select("*", *_cells(side, "__o"), F.explode(offsets).alias("__off"))
    return staged.select(
        *[c for c in df.columns],
        *[(F.col(f"__o{a}") + F.col("__off")[i]).alias(f"__c{a}") for i, a in enumerate("xyz")])


def nearest(queries: DataFrame, candidates: DataFrame, qid: str, cid: str, lat: str, lon: str,
            carry: list[str], start_metres: float = 500.0) -> DataFrame:
    """For every query point, the nearest candidate with a different id (ties
    by candidate id): ``qid``, ``nearest_id``, ``distance_m`` and the
    ``carry`` columns of the candidate prefixed ``nearest_``; nulls when no
    candidate exists."""
    spark = queries.sparkSession
    q = with_xyz(queries.select(F.col(qid).alias("__qid"), F.col(lat).alias("__qlat"),
                                F.col(lon).alias("__qlon")), "__qlat", "__qlon")
    c = with_xyz(candidates.select(F.col(cid).alias("__cid"), F.col(lat).alias("__clat"),
                                   F.col(lon).alias("__clon"),
                                   *[F.col(k).alias(f"nearest_{k}") for k in carry]),
                 "__clat", "__clon")
    best_fields = ["distance_m", "nearest_id"] + [f"nearest_{k}" for k in carry]
    settled = []
    pending = q
    side = start_metres
    has_candidates = not c.isEmpty()
    while has_candidates:
        covers_everything = side >= 2 * EARTH_RADIUS_M
        probes = _probe(pending, side, 1)
        cells = c.select("*", *_cells(side))
        pairs = probes.join(cells, ["__cx", "__cy", "__cz"]).filter(F.col("__cid") != F.col("__qid"))
        pairs = pairs.withColumn("distance_m", haversine_m(F.col("__qlat"), F.col("__qlon"),
                                                          F.col("__clat"), F.col("__clon")))
        best = pairs.groupBy("__qid").agg(F.min(F.struct(
            F.col("distance_m"), F.col("__cid").alias("nearest_id"),
            *[F.col(f"nearest_{k}") for k in carry])).alias("__b"))
        reach = arc_for_chord(side)
        done = best.filter(F.lit(covers_everything) | (F.col("__b.distance_m") <= reach))
        done = materialize(done.select("__qid", *[F.col(f"__b.{f}").alias(f) for f in best_fields]))
        settled.append(done)
        pending = materialize(pending.join(done.select("__qid"), "__qid", "left_anti"))
        if covers_everything or pending.isEmpty():
            break
        side *= 2
    result = settled[0] if settled else None
    for frame in settled[1:]:
        result = result.unionByName(frame)
    out = queries.select(F.col(qid).alias("__qid"))
    if result is not None:
        out = out.join(result, "__qid", "left")
    else:
        kinds = {"distance_m": "double", "nearest_id": candidates.schema[cid].dataType} | {
            f"nearest_{k}": candidates.schema[k].dataType for k in carry}
        for f in best_fields:
            out = out.withColumn(f, F.lit(None).cast(kinds[f]))
    return out.withColumnRenamed("__qid", qid)


def proximity_edges(points: DataFrame, pid: str, lat: str, lon: str, within_metres: float) -> DataFrame:
    """Undirected links ``(src, dst)`` between points at most
    ``within_metres`` apart (great circle), enough to connect the same
    components as all such pairs: one for each pair of cells, as all points of a
    cell are linked."""
    chord = chord_for_arc(within_metres)
    fine = chord / math.sqrt(3)      # any two points in one fine cell are within range
    reach = math.ceil(chord / fine)  # cells that can hold a point within range
    p = with_xyz(points.select(F.col(pid).alias("__id"), F.col(lat).alias("__lat"),
                               F.col(lon).alias("__lon")), "__lat", "__lon")
    located = p.select("*", *_cells(fine))
    rep = located.groupBy("__cx", "__cy", "__cz").agg(F.min("__id").alias("__rep"))
    star = located.join(rep, ["__cx", "__cy", "__cz"]).filter(F.col("__id") != F.col("__rep")) \
        .select(F.col("__id").alias("src"), F.col("__rep").alias("dst"))
    probes = _probe(p, fine, reach, forward_only=True).select(
        F.col("__id").alias("__a"), F.col("__lat").alias("__alat"), F.col("__lon").alias("__alon"),
        F.struct(*_cells(fine)).alias("__from"), "__cx", "__cy", "__cz")
    across = probes.join(located, ["__cx", "__cy", "__cz"]).filter(
        haversine_m(F.col("__alat"), F.col("__alon"), F.col("__lat"), F.col("__lon")) <= within_metres
    ).groupBy("__from", "__cx", "__cy", "__cz").agg(F.min(F.struct(F.col("__a").alias("src"), F.col("__id").alias("dst"))).alias("link")) \
        .select("link.src", "link.dst")
    return star.unionByName(across)


def pairs_within(points: DataFrame, pid: str, lat: str, lon: str, within_metres: float) -> DataFrame:
    """All pairs ``(src, dst)`` of different points at most ``within_metres``
    apart (great circle), each in both directions."""
    p = with_xyz(points.select(F.col(pid).alias("__id"), F.col(lat).alias("__lat"), F.col(lon).alias("__lon")),
                 "__lat", "__lon")
    side = chord_for_arc(within_metres) * (1 + 1e-9)  # rounding must not part neighbours at the very limit
    probes = _probe(p, side, 1).select(F.col("__id").alias("src"), F.col("__lat").alias("__alat"),
                                       F.col("__lon").alias("__alon"), "__cx", "__cy", "__cz")
    return probes.join(p.select("*", *_cells(side)), ["__cx", "__cy", "__cz"]).filter(
        (F.col("src") != F.col("__id"))
        & (haversine_m(F.col("__alat"), F.col("__alon"), F.col("__lat"), F.col("__lon")) <= within_metres)
    ).select("src", F.col("__id").alias("dst"))


def connected_components(vertices: DataFrame, edges: DataFrame, vid: str = "id") -> DataFrame:
    """``(vid, component)``: the smallest vertex id of each vertex's component.

    In each round every linked vertex joins the first one of its neighbourhood, in
    an order drawn anew, and links then lead from group to group.  A long chain
    shrinks by a constant share as a dense place does, so the rounds grow with the
    logarithm of the number of vertices."""
    def between_groups(links: DataFrame) -> DataFrame:
        return materialize(links.filter("src != dst").distinct())

    links = between_groups(edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    groups = vertices.select(F.col(vid).alias("v"), F.col(vid).alias("group"))
    for turn in itertools.count():
        if links.isEmpty():
            break

        def drawn(column: str) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), column), F.col(column).alias("id"))

        first = materialize(links.groupBy("src").agg(F.min(drawn("dst")).alias("near"))
                            .select("src", F.least("near", drawn("src"))["id"].alias("head")))
        links = between_groups(
            links.join(first, "src").select(F.col("head").alias("src"), F.col("dst").alias("other"))
            .join(first.withColumnRenamed("src", "other"), "other").select("src", F.col("head").alias("dst")))
        groups = groups.join(first.withColumnRenamed("src", "group"), "group", "left") \
            .select("v", F.coalesce("head", "group").alias("group"))
    groups = materialize(groups)
    smallest = groups.groupBy("group").agg(F.min("v").alias("component"))
    return groups.join(smallest, "group").select(F.col("v").alias(vid), "component")
