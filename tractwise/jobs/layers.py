"""Fetch boundary layers with arbitrary attributes and spatially join requests to them."""

import re
import zlib
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.concurrency import side_by_side
from tractwise.functions.outlines import parse_outline
from tractwise.operators.columns import create_local_dataframe, union_batches
from tractwise.operators.joins import lookup_join
from tractwise.operators.polygons import PolygonIndex
from tractwise.operators.validation import METADATA_MARKER
from tractwise.schema import REQUEST_ID
from tractwise.sources import catalog
from tractwise.sources.feed import explode_records_as_maps
from tractwise.sources.pulls import Fetched, PageService, fetch_pulls
from tractwise.workspace import Workspace, materialize

MAX_ATTRIBUTES = 1_000
_AREA_INDEX = f"{catalog.UNLISTED_MARKER}area_no"
_ATTRIBUTE_COLUMNS = ["attribute", "attribute_value"]
_REPORT_SCHEMA = dict.fromkeys(
    ("dataset", *_ATTRIBUTE_COLUMNS), "string"
) | dict.fromkeys(("areas", "usable_areas", "requests"), "bigint")


def import_layers(
    home: Workspace,
    pulls: DataFrame,
    service: PageService,
    datasets: Sequence[str],
    requests: DataFrame,
    geometry: str = "the_geom",
) -> DataFrame:
    """Write a layer table and a tagged-requests table from each dataset's latest complete pull.

    The layer table has one column per attribute. The ``requests_in_`` table has one row per request
    and containing area, with the area's attributes in the ``area`` map column (null if no area
    matches). A dataset without a complete pull keeps its existing tables.

    Returns counts of areas, areas with valid geometry and distinct requests, grouped by dataset,
    attribute and value.
    """
    selected_pulls = pulls.filter(F.col("dataset").isin(list(datasets)))
    fetched = fetch_pulls(selected_pulls, service, home.path("pulls"))
    tasks = (
        partial(_import_layer, home, fetched, name, requests, geometry)
        for name in datasets
    )
    reports = [
        report for report in side_by_side(home.spark, tasks) if report is not None
    ]
    return union_batches(
        [create_local_dataframe(home.spark, [], _REPORT_SCHEMA), *reports]
    )


def get_layer_table_name(dataset: str) -> str:
    """Return the dataset's table name, with a checksum suffix if it had to be sanitized."""
    sanitized = re.sub("[^a-z0-9_]", "_", dataset.lower())
    checksum = "" if sanitized == dataset else f"_{zlib.crc32(dataset.encode()):x}"
    return f"layer_{sanitized}{checksum}"


def _import_layer(
    home: Workspace, fetched: Fetched, dataset: str, requests: DataFrame, geometry: str
) -> DataFrame | None:
    if (pages := fetched.latest(dataset)) is None:
        return None
    indexed_df = explode_records_as_maps(pages).withColumn(
        _AREA_INDEX, F.monotonically_increasing_id()
    )
    records = materialize(indexed_df)
    attribute_names = _collect_attribute_names(records, geometry)
    record = F.col("record")
    names_array = F.lit(attribute_names).cast("array<string>")
    column_aliases = zip(
        [geometry, *attribute_names],
        _disambiguate_column_names([geometry, *attribute_names]),
    )
    layer_df = records.select(
        *(record[key].alias(column) for key, column in column_aliases)
    )
    catalog.replace_table(layer_df, home.table(get_layer_table_name(dataset)))

    attribute_map = F.map_from_arrays(
        names_array, F.transform(names_array, lambda name: record[name])
    )
    areas = records.select(
        _AREA_INDEX, attribute_map.alias("area"), record[geometry].alias("outline")
    )
    joined_df = PolygonIndex.build(areas, geometry="outline").join(requests)
    tagged_df = catalog.replace_table(
        joined_df, home.table(f"requests_in_{get_layer_table_name(dataset)}")
    )

    exploded_attributes = F.explode("area").alias(*_ATTRIBUTE_COLUMNS)
    area_counts = (
        areas.select(
            "area", parse_outline(F.col("outline")).isNotNull().alias("usable")
        )
        .select(exploded_attributes, "usable")
        .groupBy(*_ATTRIBUTE_COLUMNS)
        .agg(F.count("*").alias("areas"), F.count_if("usable").alias("usable_areas"))
    )
    request_counts = _count_requests_by_attribute(
        tagged_df, areas.select(_AREA_INDEX, exploded_attributes)
    )
    report = lookup_join(area_counts, request_counts, _ATTRIBUTE_COLUMNS).fillna(
        {"requests": 0}
    )
    # Materialize per layer: in one combined plan, the driver would replan all layers after every stage.
    return materialize(report.withColumn("dataset", F.lit(dataset)))


def _count_requests_by_attribute(
    tagged_df: DataFrame, area_attributes: DataFrame
) -> DataFrame:
    """Count distinct requests per attribute and value in ``area_attributes``.

    Requests in the same set of areas share the same attribute values, so they are pre-aggregated by
    area set. Joining attributes to the sets avoids shuffling their strings with every request.
    """
    matches = tagged_df.select(REQUEST_ID, _AREA_INDEX).dropna()
    by_request = matches.groupBy(REQUEST_ID).agg(
        F.sort_array(F.collect_set(_AREA_INDEX)).alias("area_set")
    )
    # Each request belongs to exactly one set, so the minimum request id is a unique key for the set.
    area_sets = by_request.groupBy("area_set").agg(
        F.min(REQUEST_ID).alias("set_id"), F.count("*").alias("requests")
    )
    return (
        area_sets.select("set_id", "requests", F.explode("area_set").alias(_AREA_INDEX))
        .join(area_attributes.hint("merge"), _AREA_INDEX)
        .select(*_ATTRIBUTE_COLUMNS, "set_id", "requests")
        .distinct()
        .groupBy(*_ATTRIBUTE_COLUMNS)
        .agg(F.sum("requests").alias("requests"))
    )


def _collect_attribute_names(records: DataFrame, geometry: str) -> list[str]:
    key = F.col("key")
    keys = records.select(F.explode(F.map_keys("record")).alias("key")).distinct()
    attribute_rows = keys.filter(
        (key != geometry) & ~key.contains(METADATA_MARKER)
    ).take(MAX_ATTRIBUTES + 1)
    if len(attribute_rows) > MAX_ATTRIBUTES:
        raise ValueError(
            f"A layer's table cannot hold more than {MAX_ATTRIBUTES} attributes."
        )
    return sorted(row.key for row in attribute_rows)


def _disambiguate_column_names(names: Sequence[str]) -> list[str]:
    """Append underscores to names that collide, since column names are case-insensitive."""
    columns = {}
    for name in names:
        while name.lower() in columns:
            name += "_"
        columns[name.lower()] = name
    return list(columns.values())
