"""Nearest site by great-circle distance.

A site table (police stations) is small and bounded; the point table (crimes) is the large
one. The operator never pairs every point with every site through a join. Instead the
usable sites are counted against a bound and turned into one expression:

* up to ``inline_max`` sites, the sites become literals in the plan: up to 64 sites,
  each point's nearest is ``least`` over one compiled (distance, name) struct per site;
  above that, ``array_min`` over ``transform`` of one literal array, an expression of
  constant size. Either way it is a plain projection with no join and no shuffle of the
  points;
* above that, the sites are dealt into chunks of about ``chunk_size``, one array row each. The
  points are read once and meet every chunk, which is scanned with ``transform``/``array_min``;
  Spark broadcasts the chunks only while they are below its size threshold.

Great-circle distances are compared by the term under the root; only winners get their miles.

Ties on distance go to the smaller site name, because structs compare field by field.
Points or sites with a NULL coordinate never take part.

A caller's own distance is a function over arrays of coordinates. It scores a batch of points
against one site per call, or pairs of points and sites above ``inline_max`` sites.

Per key (a report number that may repeat), the winner over all the key's rows is
``min(struct(distance, name))``, a decomposable aggregate: map tasks pre-reduce, so a key
holding a third of all rows costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patrolstat.functions.geo import haversine_miles, haversine_term, miles_of_term
from patrolstat.functions.udfs import ArrayDistance, distance_udf, nearest_place_udf
from patrolstat.operators.aggregates import positions_within
from patrolstat.operators.joins import bounded_rows

DistanceFn = Callable[[Column, Column, Column, Column], Column]

DEFAULT_INLINE_MAX = 1_000
LEAST_MAX = 64
DEFAULT_CHUNK_SIZE = 1_000


def usable_sites(
    sites: DataFrame,
    name: str = "division",
    lat: str = "station_lat",
    lon: str = "station_lon",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Sites with both coordinates known, as (name, lat, lon, *extra)."""
    return sites.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        F.col(name).alias("site"), F.col(lat).alias("s_lat"), F.col(lon).alias("s_lon"), *extra
    )


def _candidate(
    p_lat: Column, p_lon: Column, s_lat: Column, s_lon: Column, site: Column,
    extra: Sequence[tuple[str, Column]], distance: DistanceFn,
) -> Column:
    d = (haversine_term if distance is haversine_miles else distance)(p_lat, p_lon, s_lat, s_lon)
    cand = F.struct(d.alias("score"), site.alias("site"), *[c.alias(n) for n, c in extra])
    if distance is haversine_miles:
        # Known coordinates always give a distance, so no guard is needed.
        return cand
    # A NULL distance makes the whole candidate NULL, which array_min and min skip.
    return F.when(d.isNotNull(), cand)


def site_literal_array(rows: list[Row], extra: Sequence[str] = ()) -> Column:
    """The collected (bounded) sites as one literal array of (s_lat, s_lon, site, *extra)."""
    return F.array(
        *[
            F.struct(
                F.lit(r["s_lat"]).cast("double").alias("s_lat"),
                F.lit(r["s_lon"]).cast("double").alias("s_lon"),
                F.lit(r["site"]).alias("site"),
                *[F.lit(r[n]).alias(n) for n in extra],
            )
            for r in rows
        ]
    )


def nearest_in_array(
    sites: Column, p_lat: Column, p_lon: Column, extra: Sequence[str], distance: DistanceFn,
) -> Column:
    """The (score, site, *extra) struct of the nearest element of a site array.

    ``transform`` scores every site and ``array_min`` keeps the smallest struct, so the
    expression has the same size however many sites there are.
    """
    return F.array_min(
        F.transform(
            sites,
            lambda s: _candidate(
                p_lat, p_lon, s["s_lat"], s["s_lon"], s["site"], [(e, s[e]) for e in extra], distance
            ),
        )
    )


def nearest_of_rows(
    rows: list[Row], p_lat: Column, p_lon: Column,
    extra: Sequence[str], distance: DistanceFn,
) -> Column:
    """Nearest of a few literal sites: ``least`` over one candidate struct per site.

    Unlike a lambda, ``least`` is compiled, so scoring stays in generated code; with
    ``spark.sql.codegen.hugeMethodLimit=8000`` Spark keeps each generated method small
    enough for the JIT. Larger site lists use the constant-size array form.
    """
    if len(rows) > LEAST_MAX:
        return nearest_in_array(site_literal_array(rows, extra), p_lat, p_lon, extra, distance)
    cands = [
        _candidate(
            p_lat, p_lon, F.lit(float(r["s_lat"])), F.lit(float(r["s_lon"])), F.lit(r["site"]),
            [(n, F.lit(r[n])) for n in extra], distance,
        )
        for r in rows
    ]
    return cands[0] if len(cands) == 1 else F.least(*cands)


def nearest_per_point(
    pts: DataFrame,
    good: DataFrame,
    kept: Sequence[str],
    site_extra: Sequence[str] = (),
    distance: DistanceFn = haversine_miles,
    distance_fn: ArrayDistance | None = None,
    inline_max: int = DEFAULT_INLINE_MAX,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """(*kept, best): candidates (score, site, *site_extra) for each point's nearest site.

    ``pts`` has ``p_lat`` and ``p_lon``, both known; ``good`` comes from ``usable_sites``. Up to
    ``inline_max`` sites a point has one candidate, beyond that several, of which the smallest
    is the nearest. Without sites, ``best`` is NULL.
    """
    rows = bounded_rows(good, inline_max, "site")
    if rows is None:
        if distance_fn is not None:
            return _nearest_of_pairs(pts, good, kept, site_extra, distance_fn)
        return _nearest_chunked(pts, good, kept, site_extra, distance, chunk_size)
    if not rows:
        fields = [T.StructField("score", T.DoubleType()), T.StructField("site", good.schema["site"].dataType)]
        fields += [T.StructField(n, good.schema[n].dataType) for n in site_extra]
        best = F.lit(None).cast(T.StructType(fields))
    elif distance_fn is not None:
        found = nearest_place_udf(distance_fn, [(r["s_lat"], r["s_lon"]) for r in rows])("p_lat", "p_lon")
        site = F.get(site_literal_array(rows, site_extra), found["place"])
        cand = F.struct(found["distance"].alias("score"), site["site"].alias("site"), *[site[e].alias(e) for e in site_extra])
        best = F.when(found["place"].isNotNull(), cand)
    else:
        best = nearest_of_rows(rows, F.col("p_lat"), F.col("p_lon"), site_extra, distance)
    return pts.select(*kept, best.alias("best"))


def nearest_site_by_key(
    points: DataFrame,
    sites: DataFrame,
    key: str | Sequence[str],
    lat: str = "lat",
    lon: str = "lon",
    site_name: str = "division",
    site_lat: str = "station_lat",
    site_lon: str = "station_lon",
    site_extra: Sequence[str] = (),
    carried: Sequence[str] = (),
    distance: DistanceFn = haversine_miles,
    inline_max: int = DEFAULT_INLINE_MAX,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    distance_fn: ArrayDistance | None = None,
) -> DataFrame:
    """One row per key with at least one usable point: (key..., site, distance, *site_extra,
    *carried).

    ``carried`` names columns of the points whose smallest value per key is kept.

    ``distance_fn``, a Python function over arrays of coordinates, replaces ``distance``.

    The site is the one at the smallest distance over all of the key's points and all
    usable sites; equal distances go to the smaller site name. Points with a NULL
    coordinate are skipped; if no site is usable the result is empty.
    """
    keys = [key] if isinstance(key, str) else list(key)
    pts = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        *keys, *carried, F.col(lat).alias("p_lat"), F.col(lon).alias("p_lon")
    )
    good = usable_sites(sites, site_name, site_lat, site_lon, site_extra)
    per_row = nearest_per_point(
        pts, good, [*keys, *carried], site_extra, distance, distance_fn, inline_max, chunk_size
    )

    # min skips NULL candidates; testing for NULL only after the aggregate keeps the
    # optimizer from pushing the scoring expression into a filter below the projection,
    # which would evaluate it twice per row.
    least = [F.min(c).alias(c) for c in ("best", *carried)]
    winners = per_row.groupBy(*keys).agg(*least).where(F.col("best").isNotNull())
    score = F.col("best.score")
    in_miles = distance_fn is None and distance is haversine_miles
    return winners.select(
        *keys,
        F.col("best.site").alias(site_name),
        (miles_of_term(score) if in_miles else score).alias("distance"),
        *[F.col(f"best.{n}").alias(n) for n in site_extra],
        *carried,
    )


def _nearest_of_pairs(
    pts: DataFrame, good: DataFrame, kept: Sequence[str], site_extra: Sequence[str], distance_fn: ArrayDistance,
) -> DataFrame:
    """Per pair of a point row and a site, the candidate struct; pairs go to Python in batches."""
    cand = _candidate(
        F.col("p_lat"), F.col("p_lon"), F.col("s_lat"), F.col("s_lon"), F.col("site"),
        [(e, F.col(f"of_site.{e}")) for e in site_extra], distance_udf(distance_fn),
    )
    sites = good.select("site", "s_lat", "s_lon", F.struct(F.lit(0).alias("_"), *site_extra).alias("of_site"))
    return pts.crossJoin(sites).select(*kept, cand.alias("best"))


def _nearest_chunked(
    pts: DataFrame, good: DataFrame, kept: Sequence[str], site_extra: Sequence[str],
    distance: DistanceFn, chunk_size: int,
) -> DataFrame:
    """Per point row and chunk of about ``chunk_size`` sites, the chunk's nearest site.

    The sites are dealt by hash into rows that hold an array each. The points are read once and
    meet every such row; the winners meet in the caller's per-key ``min``.
    """
    distinct = good.distinct()
    chunks = -(-distinct.count() // chunk_size)
    dealt = distinct.groupBy(F.pmod(F.xxhash64("site", "s_lat", "s_lon"), F.lit(chunks)).alias("chunk"))
    arrays = dealt.agg(F.collect_list(F.struct("s_lat", "s_lon", "site", *site_extra)).alias("sites")).select("sites")
    best = nearest_in_array(F.col("sites"), F.col("p_lat"), F.col("p_lon"), site_extra, distance)
    return pts.crossJoin(arrays).select(*kept, best.alias("best"))


def site_pairs(
    points: DataFrame,
    sites: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    site_name: str = "division",
    site_lat: str = "station_lat",
    site_lon: str = "station_lon",
    keep: Sequence[str] = (),
    usable_only: bool = False,
    distance: DistanceFn = haversine_miles,
    inline_max: int = DEFAULT_INLINE_MAX,
) -> DataFrame:
    """Every point row paired with every site, with the distance between them.

    The pairs are the requested output here. Up to ``inline_max`` sites travel inside the plan
    as one literal array, and each point row expands into a row per site without a join. A
    larger site table meets the points in a join without a condition. A site without
    coordinates gives a NULL distance unless ``usable_only`` drops it.
    """
    site_cols = sites.select(
        F.col(site_name).alias("site"),
        F.col(site_lat).cast("double").alias("s_lat"),
        F.col(site_lon).cast("double").alias("s_lon"),
    )
    if usable_only:
        site_cols = site_cols.where(F.col("s_lat").isNotNull() & F.col("s_lon").isNotNull())
    rows = bounded_rows(site_cols, inline_max, "site")
    pts = points.select(*keep, F.col(lat).alias("p_lat"), F.col(lon).alias("p_lon"))
    if rows is None:
        paired = pts.crossJoin(site_cols.select(F.struct("s_lat", "s_lon", "site").alias("s")))
    else:
        empty = F.array().cast("array<struct<s_lat:double,s_lon:double,site:string>>")
        paired = pts.select("*", F.explode(site_literal_array(rows) if rows else empty).alias("s"))
    return paired.select(
        *keep,
        F.col("s.site").alias(site_name),
        distance(F.col("p_lat"), F.col("p_lon"), F.col("s.s_lat"), F.col("s.s_lon")).alias("distance"),
    )


def _sorted_sites(rows: list[Row], lat: Column, lon: Column, distance: DistanceFn) -> Column:
    """A few literal sites as an array of (distance, site), nearest first."""
    scored = lambda s_lat, s_lon, site: F.struct(distance(lat, lon, s_lat, s_lon).alias("distance"), site.alias("site"))
    if len(rows) > LEAST_MAX:
        return F.sort_array(F.transform(site_literal_array(rows), lambda s: scored(s["s_lat"], s["s_lon"], s["site"])))
    return F.sort_array(F.array(*[scored(F.lit(r["s_lat"]), F.lit(r["s_lon"]), F.lit(r["site"])) for r in rows]))


def ranked_site_pairs(
    points: DataFrame,
    sites: DataFrame,
    key: str,
    lat: str = "lat",
    lon: str = "lon",
    site_name: str = "division",
    site_lat: str = "station_lat",
    site_lon: str = "station_lon",
    distance: DistanceFn = haversine_miles,
    expand_chunk: int = 100_000,
    inline_max: int = DEFAULT_INLINE_MAX,
) -> DataFrame:
    """For each key, every (usable point row, usable site) pair numbered 1, 2, ... from the
    nearest, ties by site name: (key, site, distance, rn).

    Nearly every key has all its rows at one point. Its sites are sorted inside one row, and the
    pairs are never shuffled. The pairs of the other keys, and of all keys above ``inline_max``
    sites, are numbered through range partitions (``positions_within``), so that a key with a
    large share of the points is split over tasks.

    Identical points of one key give interchangeable pairs, so they are counted, ranked once
    and expanded with consecutive numbers.
    """
    located = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(key, lat, lon)
    rows = bounded_rows(usable_sites(sites, site_name, site_lat, site_lon), inline_max, "site")
    if rows is None:
        numbered = _numbered_pairs(located, sites, key, lat, lon, site_name, site_lat, site_lon, distance)
    elif not rows:
        return site_pairs(located, sites, lat, lon, site_name, site_lat, site_lon, [key], True, distance).withColumn("rn", F.lit(1))
    else:
        point = F.struct(F.col(lat).alias("lat"), F.col(lon).alias("lon"))
        per_key = located.groupBy(key).agg(
            F.min(point).alias("point"), F.max(point).alias("last"), F.count(F.lit(1)).alias("copies")
        )
        in_order = _sorted_sites(rows, F.col("point.lat"), F.col("point.lon"), distance)
        alone = per_key.where(F.col("point") == F.col("last")).select(
            key, "copies", F.posexplode(in_order).alias("place", "s")
        )
        alone = alone.select(
            key, F.col("s.site").alias(site_name), F.col("s.distance").alias("distance"), "copies",
            (F.col("place") * F.col("copies") + 1).alias("first_rn"),
        )
        several = per_key.where(F.col("point") < F.col("last")).select(F.col(key).alias("moving"))
        scattered = located.join(several, F.col(key).eqNullSafe(F.col("moving")), "left_semi")
        numbered = alone.unionByName(
            _numbered_pairs(scattered, sites, key, lat, lon, site_name, site_lat, site_lon, distance)
        )
    return _expand_copies(numbered, key, site_name, expand_chunk)


def _numbered_pairs(
    located: DataFrame, sites: DataFrame, key: str, lat: str, lon: str,
    site_name: str, site_lat: str, site_lon: str, distance: DistanceFn,
) -> DataFrame:
    """(key, site, distance, copies, first_rn) of all pairs, numbered across tasks."""
    pts = located.groupBy(key, lat, lon).agg(F.count(F.lit(1)).alias("copies"))
    pairs = site_pairs(
        pts, sites, lat, lon, site_name, site_lat, site_lon,
        keep=(key, "copies"), usable_only=True, distance=distance,
    )
    grouped = pairs.groupBy(key, "distance", site_name).agg(F.sum("copies").alias("copies"))
    return positions_within(grouped, key, ["distance", site_name], "copies").select(
        key, site_name, "distance", "copies", "first_rn"
    )


def _expand_copies(numbered: DataFrame, key: str, site_name: str, expand_chunk: int) -> DataFrame:
    """One row per copy, numbered from ``first_rn``.

    A pair standing for more than ``expand_chunk`` copies is cut into chunks, which are spread
    over tasks before expanding, so no task emits millions of rows for one pair.
    """
    last_rn = F.col("first_rn") + F.col("copies") - 1
    small = numbered.where(F.col("copies") <= expand_chunk).select(
        key, site_name, "distance", F.explode(F.sequence(F.col("first_rn"), last_rn)).alias("rn")
    )
    n_chunks = F.floor((F.col("copies") - 1) / F.lit(expand_chunk)).cast("long")
    chunks = numbered.where(F.col("copies") > expand_chunk).select(
        key, site_name, "distance", "first_rn", "copies",
        F.explode(F.sequence(F.lit(0).cast("long"), n_chunks)).alias("chunk"),
    ).repartition(key, "distance", site_name, "chunk")
    start = F.col("first_rn") + F.col("chunk") * F.lit(expand_chunk)
    stop = F.least(start + F.lit(expand_chunk - 1), last_rn)
    large = chunks.select(key, site_name, "distance", F.explode(F.sequence(start, stop)).alias("rn"))
    return small.unionByName(large).withColumn("rn", F.col("rn").cast("int"))
