"""Exact distance searches that avoid all-pairs comparisons in dense areas.

Points are aggregated per cube of a 3D grid into a count, a bounding box and one or two sample
points. Most candidates are resolved from these summaries. Sparse cubes are then compared point by
point, and unresolved dense cubes are subdivided and aggregated again.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.dates import time_bucket
from tractwise.functions.sphere import AXES, distance_m, to_cartesian
from tractwise.operators.columns import union_batches
from tractwise.operators.components import connected_components
from tractwise.operators.joins import broadcast_if_few, lookup_join
from tractwise.workspace import materialize

# Maximum comparisons for one point, or one pair of cubes, before subdividing further.
MAX_COMPARISONS = 256
_SUBDIVISION_FACTOR = 4
# Cartesian distances have a tolerance of one micrometre; cubes that small are not subdivided.
_TOLERANCE_M = 1e-6
# Slightly above sqrt(3), the ratio of a cube's diagonal to its side length.
_CUBE_DIAGONAL_FACTOR = 1.75
_CUBES_PER_BLOCK = 10


def nearest_within(
    points: DataFrame,
    targets: DataFrame,
    radius_m: float,
    max_comparisons: int = MAX_COMPARISONS,
) -> DataFrame:
    """Join each point to its nearest target within ``radius_m`` and add ``distance_m``.

    Both inputs need ``lat`` and ``long``. The remaining target columns are appended and break ties
    in column order; they are null if no target is in range. ``points`` is read twice.
    """
    target_columns = [name for name in targets.columns if name not in ("lat", "long")]
    sites = targets.groupBy("lat", "long").agg(
        F.min(F.struct(*target_columns)).alias("target")
    )
    sites = materialize(_place(sites))
    side_m = 1.5 * radius_m
    position = F.col("at")
    query_points = _place(points.select("lat", "long").distinct())
    frontier = _explode_nearby_cubes(
        query_points,
        "parent",
        _point_to_box(position),
        radius_m,
        side_m * _SUBDIVISION_FACTOR,
    )

    lower_bound = _box_distance(_point_to_box(position), F.col("box"))
    upper_bound = _box_distance(_point_to_box(position), _point_to_box(F.col("member")))
    sample_point = F.struct(
        *(F.min_by(position[axis], position["x"]).alias(axis) for axis in AXES)
    )
    cube_aggs = (
        F.count("*").alias("size"),
        _box().alias("box"),
        sample_point.alias("member"),
    )
    candidate_batches = []
    while True:
        keyed_sites = sites.withColumns(
            {
                "parent": _cube_key(position, side_m * _SUBDIVISION_FACTOR),
                "cube": _cube_key(position, side_m),
            }
        )
        needs_split = (F.col("size") > max_comparisons) & F.lit(side_m > _TOLERANCE_M)
        candidate_cubes = materialize(
            frontier.join(
                keyed_sites.groupBy("parent", "cube").agg(*cube_aggs), "parent"
            )
            .select(
                *query_points.columns,
                "cube",
                "size",
                lower_bound.alias("gap"),
                upper_bound.alias("seen"),
            )
            .filter(F.col("gap") <= radius_m + _TOLERANCE_M)
            # Prune cubes farther than the closest sample point: they cannot hold the nearest target.
            .withColumn("seen", F.min("seen").over(Window.partitionBy("lat", "long")))
            .filter(F.col("gap") <= F.col("seen") + _TOLERANCE_M)
            .select(*query_points.columns, "cube", needs_split.alias("crowded"))
        )
        cube_targets = keyed_sites.select(
            "cube", "target", F.struct("lat", "long").alias("site")
        )
        candidate_batches.append(
            candidate_cubes.filter("NOT crowded").join(
                cube_targets.hint("merge"), "cube"
            )
        )
        frontier = candidate_cubes.filter("crowded").select(
            *query_points.columns, F.col("cube").alias("parent")
        )
        if frontier.isEmpty():
            break
        side_m /= _SUBDIVISION_FACTOR

    nearest = (
        union_batches(candidate_batches)
        .withColumn(
            "distance_m", _point_distance(F.struct("lat", "long"), F.col("site"))
        )
        .filter(F.col("distance_m") <= radius_m)
        .groupBy("lat", "long")
        .agg(F.min(F.struct("distance_m", "target")).alias("best"))
        .select("lat", "long", "best.target.*", "best.distance_m")
    )
    return lookup_join(points, nearest, ["lat", "long"])


def cluster_events(
    events: DataFrame,
    radius_m: float,
    max_gap: timedelta,
    max_comparisons: int = MAX_COMPARISONS,
) -> DataFrame:
    """Transitively cluster same-kind events within ``radius_m`` and ``max_gap`` of each other.

    ``events`` needs a unique ``id`` plus ``kind``, ``time``, ``lat`` and ``long``, all non-null.
    Returns each ``id`` with its cluster's lowest id (``cluster_id``), ``cluster_size`` and
    ``started_at``.

    Events that share a cube with a diagonal below the radius and a time bucket of length
    ``max_gap`` are always connected. Each such group becomes one graph node, so only edges between
    groups need to be found.
    """
    events = _place(
        materialize(events.withColumn("period", time_bucket(F.col("time"), max_gap)))
    )
    side_m = radius_m / _CUBE_DIAGONAL_FACTOR
    groups = materialize(_summarize_cubes(events, side_m, "kind", "period"))
    pairs = _find_candidate_pairs(groups, radius_m, side_m)
    components = connected_components(
        _build_edges(events, pairs, side_m, radius_m, max_gap, max_comparisons)
    )

    nodes = groups.select("key", "node", "events", "first.time")
    connected_nodes = materialize(nodes.join(components.hint("merge"), "node"))
    clusters = connected_nodes.groupBy("component").agg(
        F.min("node"), F.sum("events"), F.min("time")
    )
    group_clusters = (
        lookup_join(connected_nodes.select("key", "component"), clusters, ["component"])
        .drop("component")
        .union(nodes.join(connected_nodes, "node", "left_anti").select(*nodes.columns))
        .toDF("key", "cluster_id", "cluster_size", "started_at")
    )
    event_keys = events.select("id", _key(side_m).alias("key"))
    return event_keys.join(group_clusters.hint("merge"), "key").drop("key")


def _key(side_m: float) -> Column:
    return F.concat_ws(" ", _cube_key(F.col("at"), side_m), "period", "kind")


def _summarize_cubes(
    events: DataFrame, side_m: float, *extra_keys: str | Column
) -> DataFrame:
    """Aggregate each ``key`` (cube, period, kind) to its bounding box and first and last event."""
    first_event, last_event = (
        F.struct(
            *(agg_func(name, "time").alias(name) for name in ("time", "lat", "long"))
        )
        for agg_func in (F.min_by, F.max_by)
    )
    return events.groupBy(_key(side_m).alias("key"), *extra_keys).agg(
        F.min("id").alias("node"),
        F.count("*").alias("events"),
        _box().alias("box"),
        first_event.alias("first"),
        last_event.alias("last"),
    )


def _earlier_group_struct() -> Column:
    return F.struct("key", "events", "box", "last").alias("early")


def _later_group_struct() -> Column:
    return F.struct("key", "events", "box", "first").alias("late")


def _find_candidate_pairs(
    groups: DataFrame, radius_m: float, side_m: float
) -> DataFrame:
    """Return the unique pairs of nearby groups in the same or consecutive periods.

    A block contains a bounded number of cubes, which bounds the join fan-out per group.
    """
    block_side_m = _CUBES_PER_BLOCK * side_m
    earlier_groups = _explode_nearby_cubes(
        groups, "block", F.col("box"), radius_m + side_m, block_side_m
    ).select(
        "block", "period", "kind", F.col("node").alias("a"), _earlier_group_struct()
    )
    later_groups = groups.withColumn("lead", F.explode(F.lit([0, 1]))).select(
        _cube_key(F.col("box.low"), block_side_m).alias("block"),
        (F.col("period") - F.col("lead")).alias("period"),
        "kind",
        "lead",
        F.col("node").alias("b"),
        _later_group_struct(),
    )
    return earlier_groups.join(
        later_groups.hint("merge"), ["block", "period", "kind"]
    ).filter("lead = 1 OR a < b")


def _build_edges(
    events: DataFrame,
    pairs: DataFrame,
    side_m: float,
    radius_m: float,
    max_gap: timedelta,
    max_comparisons: int,
) -> DataFrame:
    """Return the node pairs ``a``, ``b`` connected by at least one pair of their events."""
    within_radius = (
        _box_distance(F.col("early.box"), F.col("late.box")) <= radius_m + _TOLERANCE_M
    )
    within_gap = F.col("late.first.time") - F.col("early.last.time") <= F.lit(max_gap)
    endpoints_match = (
        _point_distance(F.col("early.last"), F.col("late.first")) <= radius_m
    )
    is_small_pair = (
        F.col("early.events").cast("double") * F.col("late.events") <= max_comparisons
    )
    edge_batches = []
    while True:
        pair_status = F.when(endpoints_match, "linked").when(
            is_small_pair | F.lit(side_m <= _TOLERANCE_M), "compare"
        )
        classified_pairs = materialize(
            pairs.filter(within_radius & within_gap)
            .select("a", "b", pair_status.otherwise("split"), "early.key", "late.key")
            .toDF("a", "b", "verdict", "early_key", "late_key")
        )
        confirmed_edges = classified_pairs.filter("verdict = 'linked'").select("a", "b")
        edge_batches.append(confirmed_edges)

        pending_pairs = classified_pairs.filter("verdict != 'linked'")
        pending_count, needs_split = pending_pairs.selectExpr(
            "count(*)", "any(verdict = 'split')"
        ).first()
        pending_keys = pending_pairs.select(
            F.explode(F.array("early_key", "late_key")).alias("key")
        )
        pending_keys = broadcast_if_few(pending_keys.distinct(), 2 * pending_count)
        keyed_events = events.withColumn("key", _key(side_m))
        events = materialize(
            lookup_join(keyed_events, pending_keys, ["key"], "left_semi")
        )
        edge_batches.append(
            _compare_cube_pairs(
                classified_pairs.filter("verdict = 'compare'"),
                events,
                radius_m,
                max_gap,
            )
        )
        if not needs_split:
            return union_batches(edge_batches)

        subcubes = materialize(
            _summarize_cubes(
                events, side_m / _SUBDIVISION_FACTOR, _key(side_m).alias("parent")
            )
        )
        side_m /= _SUBDIVISION_FACTOR
        pairs = (
            lookup_join(
                classified_pairs.filter("verdict = 'split'"),
                confirmed_edges.distinct(),
                ["a", "b"],
                "left_anti",
            )
            .join(
                subcubes.select(
                    F.col("parent").alias("early_key"), _earlier_group_struct()
                ),
                "early_key",
            )
            .join(
                subcubes.select(
                    F.col("parent").alias("late_key"), _later_group_struct()
                ),
                "late_key",
            )
        )


def _compare_cube_pairs(
    pairs: DataFrame, events: DataFrame, radius_m: float, max_gap: timedelta
) -> DataFrame:
    """Find edges between sparse cubes by comparing their distinct positions pairwise."""
    positions = (
        events.groupBy("key", "lat", "long")
        .agg(F.min("time").alias("first"), F.max("time").alias("last"))
        .select("key", F.struct("lat", "long", "first", "last"))
    )
    return (
        pairs.join(positions.toDF("early_key", "early"), "early_key")
        .join(positions.toDF("late_key", "late"), "late_key")
        .filter(F.col("late.first") - F.col("early.last") <= F.lit(max_gap))
        .filter(_point_distance(F.col("early"), F.col("late")) <= radius_m)
        .select("a", "b")
        .distinct()
    )


def _place(df: DataFrame) -> DataFrame:
    return df.withColumn("at", to_cartesian(F.col("lat"), F.col("long")))


def _point_distance(left: Column, right: Column) -> Column:
    return distance_m(left["lat"], left["long"], right["lat"], right["long"])


def _cube_key(point: Column, side_m: float) -> Column:
    """Return the key of the point's cube. Strings sort and join much faster than structs."""
    return F.concat_ws(" ", *(F.floor(point[axis] / side_m) for axis in AXES))


def _explode_nearby_cubes(
    df: DataFrame, output_column: str, box: Column, buffer_m: float, side_m: float
) -> DataFrame:
    """Explode each row to one row per cube within ``buffer_m`` of its box along every axis."""
    buffer_m += _TOLERANCE_M
    for axis in AXES:
        min_index = F.floor((box["low"][axis] - buffer_m) / side_m)
        max_index = F.floor((box["high"][axis] + buffer_m) / side_m)
        df = df.withColumn(axis, F.explode(F.sequence(min_index, max_index)))
    return df.withColumn(output_column, F.concat_ws(" ", *AXES)).drop(*AXES)


def _box() -> Column:
    """Aggregate a group's points into a bounding box with ``low`` and ``high`` corners."""
    low, high = (
        F.struct(*(agg_func(f"at.{axis}").alias(axis) for axis in AXES))
        for agg_func in (F.min, F.max)
    )
    return F.struct(low.alias("low"), high.alias("high"))


def _point_to_box(point: Column) -> Column:
    return F.struct(point.alias("low"), point.alias("high"))


def _box_distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two boxes, a lower bound on great-circle distance."""
    dx, dy, dz = (
        F.greatest(
            left["low"][axis] - right["high"][axis],
            right["low"][axis] - left["high"][axis],
            F.lit(0.0),
        )
        for axis in AXES
    )
    return F.sqrt(dx * dx + dy * dy + dz * dz)
