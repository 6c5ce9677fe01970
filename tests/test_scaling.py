"""Test that jobs scale to skewed keys and large tables."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    add_parquet_file,
    box,
    physical_plan,
    polygon,
    request,
    count_rows,
    table,
)
from tractwise import workspace
from tractwise.analytics.demand import sample_points
from tractwise.jobs.ingest import exclude_existing_ids
from tractwise.jobs.marts import build_mart
from tractwise.operators.columns import partition_filter
from tractwise.operators.cursors import after_id
from tractwise.operators.geocoding import address_positions, repair_coordinates
from tractwise.operators.joins import rows_sharing_ids
from tractwise.operators.numbering import add_row_numbers
from tractwise.operators.polygons import PolygonIndex
from tractwise.plans import inputs
from tractwise.schema import DATE, REQUEST_ID
from tractwise.sources.feed import read_entries
from tractwise.sources.snapshot import Snapshot

# Lower the thresholds so that small tables behave like large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


def test_skewed_address_uses_skew_join_when_lookup_is_too_large_to_broadcast(
    spark, settings
):
    settings(LARGE_SCALE_CONF)
    address = F.expr("concat(if(id % 3 = 0, 0, id), ' OAK ST') AS address")
    df = spark.range(60_000, numPartitions=8).select(
        "id", address, F.sha1(F.col("id").cast("string"))
    )
    requests = df.withColumns({"lat": F.col("id") * 0.0, "long": F.lit(0.0)})
    points = df.withColumns(
        {"point_id": F.col("id"), "lat": F.lit(40.0), "long": F.lit(5.0)}
    )
    repaired = repair_coordinates(requests, address_positions(points))
    assert sum(row.repaired for row in repaired.collect()) == 60_000
    assert "skew=true" in physical_plan(repaired)


def test_row_numbering_distributes_duplicate_keys_across_partitions(spark, settings):
    settings(LARGE_SCALE_CONF)
    df = spark.range(40_000, numPartitions=4).selectExpr("if(id % 2 = 0, 7, id) AS key")
    numbered = add_row_numbers(df, ["key"])
    assert (
        max(count_rows(numbered.select(F.spark_partition_id().alias("task"))).values())
        < 5_000
    )
    sorted_keys = sorted(7 if n % 2 == 0 else n for n in range(40_000))
    assert sorted(map(tuple, numbered.collect())) == list(enumerate(sorted_keys, 1))


def test_mart_scan_prunes_unused_columns(spark, sample_dir):
    plan = physical_plan(
        build_mart(inputs.staged_requests(Snapshot(spark, sample_dir)), "daily_total")
    )
    scanned_columns = re.findall(
        r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    )
    assert scanned_columns == [
        REQUEST_ID,
        "requested_datetime",
        "agency_responsible",
        "service_name",
    ]


def test_id_cursor_filter_is_pushed_down(spark, sample_dir):
    assert f"GreaterThan({REQUEST_ID},5)" in physical_plan(
        after_id(Snapshot(spark, sample_dir).lake, 5)
    )


def test_date_filter_is_pushed_down_as_timestamp_range(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    date_filter = partition_filter(
        DATE, spark.sql("VALUES DATE '2024-03-01', DATE '2024-03-09'").toDF(DATE)
    )
    plan = physical_plan(
        inputs.staged_requests(Snapshot(spark, sample_dir)).filter(date_filter)
    )
    assert "GreaterThanOrEqual(requested_datetime,2024-03-01T00:00)" in plan


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_ids_are_broadcast_only_within_limit(spark, limit, join):
    batch = spark.sql("VALUES 3L, 3L, 8L, 400L").toDF(REQUEST_ID)
    matched = rows_sharing_ids(
        spark.range(100).toDF(REQUEST_ID), batch, max_broadcast=limit
    )
    assert join in physical_plan(matched)
    assert count_rows(matched) == {3: 1, 8: 1}


def test_late_arriving_id_is_pushed_down_as_separate_range(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    batch = spark.range(10**9, 10**9 + 500).union(spark.range(7, 8)).toDF(REQUEST_ID)
    plan = physical_plan(rows_sharing_ids(Snapshot(spark, sample_dir).warehouse, batch))
    ranges = re.findall(
        rf"GreaterThanOrEqual\({REQUEST_ID},(\d+)\),LessThanOrEqual\({REQUEST_ID},(\d+)\)",
        plan,
    )
    assert ranges == [("7", "7"), (str(10**9), str(10**9 + 499))]


def test_id_lookup_matches_sparse_and_extreme_ids(spark):
    extreme_ids = spark.sql(f"VALUES {-(2**63)}L, {2**63 - 1}L, NULL")
    for batch in (spark.range(-9_000, 9_000, 77), spark.range(500).union(extreme_ids)):
        existing_df = batch.union(spark.range(10**6, 10**6 + 9)).toDF(REQUEST_ID)
        assert count_rows(
            rows_sharing_ids(existing_df, batch.toDF(REQUEST_ID))
        ) == count_rows(batch.dropna())


def test_existing_ids_are_excluded_without_shuffle_or_rescan(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    existing_rows = [request(request_id) for request_id in (1, 1, 3, 9, None)]
    existing_df = spark.read.parquet(
        add_parquet_file(tmp_path, "request_lake", existing_rows)
    )
    batch = table(
        spark,
        "request_lake",
        [request(request_id) for request_id in (1, 1, 2, 2, 3, None)],
    )
    new_df = exclude_existing_ids(batch, existing_df)
    assert count_rows(new_df, REQUEST_ID) == {2: 2, None: 1}
    assert count_rows(
        exclude_existing_ids(batch, existing_df.limit(0)), REQUEST_ID
    ) == count_rows(batch, REQUEST_ID)
    assert exclude_existing_ids(batch.limit(0), existing_df).isEmpty()
    assert not re.search("FileScan|Exchange hashpartitioning", physical_plan(new_df))


def test_feed_entries_are_materialized_to_avoid_rescans(spark, sample_dir):
    entries = read_entries(spark, Snapshot(spark, sample_dir).path("request_feed"))
    assert "FileScan" not in physical_plan(entries)


def test_missing_coordinates_do_not_skew_shuffle_join(spark, settings):
    settings(LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"})
    parcel = {"parcel_id": 1, "the_geom": polygon(box(4, 39, 6, 41))}
    layer = table(spark, "zoning_parcels", [parcel])
    points = spark.range(9_000, numPartitions=16).selectExpr(
        "array(40D, 0D, NULL)[id % 3] AS lat"
    )
    index = PolygonIndex.build(layer, max_broadcast_bytes=0)
    joined = index.join(points.withColumn("long", F.col("lat") / 8))
    partition_sizes = count_rows(
        joined.filter("parcel_id IS NULL").select(F.spark_partition_id().alias("task"))
    )
    assert partition_sizes.total() == 6_000 and max(partition_sizes.values()) < 1_500


def test_sample_points_applies_partial_limit_before_shuffle(spark):
    points = spark.range(999).selectExpr(
        f"id AS {REQUEST_ID}", "id % 2 AS area", "40D AS lat", "5D AS long"
    )
    assert re.search(
        r"WindowGroupLimit .*Partial", physical_plan(sample_points(points, 5, "area"))
    )


def test_checkpoints_use_session_checkpoint_dir(spark):
    assert (
        workspace.get_shared_folder(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )
    assert (
        "ReliableCheckpointRDD"
        in workspace.materialize(spark.range(3)).rdd.toDebugString().decode()
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)
