"""Test sources and sinks with round trips and comparisons against Python's built-in parsers."""

import csv
import io
import json
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    add_parquet_file,
    at,
    box,
    multipolygon,
    page,
    physical_plan,
    polygon,
    record,
    request,
    count_rows,
    table,
)
from tractwise.analytics.maps import assign_feature_ids
from tractwise.operators.columns import create_local_dataframe
from tractwise.plans import dashboard, storage
from tractwise.schema import (
    BUSINESS_COLUMNS,
    BUSINESS_TYPES,
    REQUEST_ID,
    NEIGHBORHOOD,
    TRACT,
)
from tractwise.sources import catalog, geojson, lake, merge
from tractwise.sources.csv_files import (
    CsvExports,
    select_malformed_records,
    read_csv,
    select_valid_records,
    write_csv,
    write_csv_batch,
)
from tractwise.sources.feed import PagedFeed
from tractwise.sources.quarantine import quarantine

# Synthetic strings that expose quoting, escaping and encoding bugs in writers and parsers.
EDGE_CASE_TEXTS = [
    *(
        '"',
        '""',
        ' a, "b" ',
        "back\\",
        "x\r\ny",
        "x\ry",
        "\n",
        "\r",
        "#",
        "NULL",
        "\t",
        "a\0b",
        "\0",
    ),
    *("\x1a\x85\u2028", "é🚧" * 20_000, '"\\' * 30_000),
]


def bucket(spark, files: dict[str, str]):
    return table(
        spark,
        "bucket_files",
        [{"file_name": n, "content": c} for n, c in files.items()],
    )


def load_sample_files(folder: str, suffix: str) -> dict[str, str]:
    rows = pq.read_table(f"{folder}/bucket_files.parquet").to_pylist()
    return {
        row["file_name"]: row["content"]
        for row in rows
        if row["file_name"].endswith(suffix)
    }


def test_feed_compacts_nested_json_and_reports_malformed_pages(spark):
    nested_json = '[{"point": {"z": [1, null], "a": "\\u00e9"}, "lat": 4, "source": true, "x@y": 1}]'
    pages = [
        page(1, nested_json),
        page(2, "[]"),
        page(3, nested_json[:-1]),
        page(4, None),
        page(5, "{}"),
    ]
    feed = PagedFeed(table(spark, "feed_pages", pages))
    actual = count_rows(
        feed.records(), "page_id", "record_no", "point", "lat", "source", REQUEST_ID
    )
    assert actual == {(1, 1, '{"z":[1,null],"a":"é"}', "4", "true", None): 1}
    assert count_rows(feed.broken_pages(), "page_id") == {3: 1, 4: 1, 5: 1}


def test_feed_preserves_numeric_literals_at_any_depth(spark):
    numbers = [
        "0.0001",
        "1.50",
        "12345678.5",
        "1e3",
        "-0",
        "-0.0",
        "7",
        "-1.5E+02",
        "9" * 25,
    ]
    point = '{"at":[%s],"note":"\\"1.50\\", 2.50]"}' % ",".join(numbers)
    body = "[%s]" % ",".join(
        f'{{"lat": {number} , "point": {point}}}' for number in numbers
    )
    records = PagedFeed(table(spark, "feed_pages", [page(1, body)])).records()
    assert count_rows(records, "lat", "point") == {
        (number, point): 1 for number in numbers
    }


def test_regex_precheck_detects_single_numeric_literal_in_page(spark, tmp_path):
    numbers = ["1.50", "1e3", "1E3", "1e+3", "1e-3", "-0", "-0.0", "-7", "7"]
    literals = [
        (number, f"{number}{whitespace}")
        for number in numbers
        for whitespace in ("", " \r\n\t")
    ]
    cases = [*literals, *((f"[{number}]", f"[{text}]") for number, text in literals)]
    cases += [(number, f'{text},"x":"y"') for number, text in literals]
    cases += [
        ("1.50", '"1.50"'),
        ("1.50, 2.50]", '"1.50, 2.50]"'),
        ("", '""'),
        (None, "null"),
    ]
    bodies = [*(f'[{{"lat":{text}}}]' for _, text in cases), None, "", "[]"]
    add_parquet_file(
        tmp_path,
        "feed_pages",
        [page(page_id, body) for page_id, body in enumerate(bodies)],
    )
    feed = PagedFeed.at(spark, str(tmp_path))
    expected = Counter(enumerate(value for value, _ in cases))
    assert count_rows(feed.records(), "page_id", "lat") == expected
    assert count_rows(feed.broken_pages(), "body") == {None: 1, "": 1}
    assert re.search(
        r"WHEN RLIKE\(body.* THEN regexp_replace\(body", physical_plan(feed.entries())
    )


def test_feed_rejects_trailing_content_and_invalid_or_misplaced_numbers(spark):
    valid_body = '[{"service_request_id":"3"}]'
    suffixes = [
        ",null] junk",
        ",null",
        " x",
        "}",
        ',"":null} junk',
        ',"more":[]',
        valid_body,
    ]
    bodies = [valid_body + suffix for suffix in suffixes] + [
        '[{1.5:"a"}]',
        '[{"lat":01.5}]',
        "[1.5]",
    ]
    pages = [page(page_id, body) for page_id, body in enumerate(bodies)]
    feed = PagedFeed(table(spark, "feed_pages", pages))
    assert (feed.records().count(), feed.broken_pages().count()) == (0, len(bodies))


def test_feed_preserves_edge_case_text(spark):
    records = [{"address": text} for text in EDGE_CASE_TEXTS]
    feed = PagedFeed(table(spark, "feed_pages", [page(1, records)]))
    assert count_rows(feed.records(), "address") == Counter(EDGE_CASE_TEXTS)
    assert count_rows(feed.discover_schema(), "records", "kinds") == {
        (len(records), "string"): 1
    }


def test_feed_since_filter_is_inclusive_and_preserves_record_numbers(spark):
    timestamps = [
        "2024-06-01T09:59:59.999999",
        "2024-06-01T10:00:00",
        None,
        "2024-06-31T10:00:00",
    ]
    feed = PagedFeed(
        table(spark, "feed_pages", [page(1, [record(1, ts) for ts in timestamps])])
    )
    assert count_rows(feed.records(since="2024-06-01T10:00:00"), "record_no") == {2: 1}
    assert feed.records(since=None).count() == 4


def test_schema_discovery_uses_last_value_for_duplicate_keys(spark):
    body = r'[{"a": "1", "a": 1, "": "true", "q\"": {"k": 1, "k": 2}}, {"a": [], "": null}]'
    schema_df = PagedFeed(table(spark, "feed_pages", [page(1, body)])).discover_schema()
    assert count_rows(schema_df, "column_name", "records", "null_values", "kinds") == {
        ("a", 2, 0, "array,number"): 1,
        ("", 2, 1, "string"): 1,
        ('q"', 1, 0, "object"): 1,
    }


def test_retried_batch_overwrites_only_its_own_partition(spark, tmp_path):
    folder = str(tmp_path / "lake")
    assert lake.read_batches(spark, folder).count() == 0
    lake.write_batch(table(spark, "request_lake", [request(1)]), folder, "first")
    first_batch_files = set((tmp_path / "lake/batch_name=first").iterdir())
    for request_ids in ([2, 3], [2, 2]):
        lake.write_batch(
            table(spark, "request_lake", list(map(request, request_ids))),
            folder,
            "second",
        )
    assert count_rows(
        lake.read_batches(spark, folder), lake.BATCH_COLUMN, REQUEST_ID
    ) == {
        ("first", 1): 1,
        ("second", 2): 2,
    }
    assert set((tmp_path / "lake/batch_name=first").iterdir()) == first_batch_files


def test_scan_prefix_merges_schemas_and_skips_non_parquet_files(spark, tmp_path):
    assert lake.scan_prefix(spark, str(tmp_path)).count() == 0
    spark.sql("SELECT 1 AS a, double('nan') AS b").write.parquet(str(tmp_path / "one"))
    spark.sql("SELECT 'x' AS c, 2 AS a").write.parquet(str(tmp_path / "two/deeper"))
    (tmp_path / "one/stray.csv").write_text("a\n3\n")
    result = lake.scan_prefix(spark, str(tmp_path))
    assert count_rows(result, "a", "b", "c") == {(1, None, None): 1, (2, None, "x"): 1}


@pytest.mark.parametrize(
    "subfolders",
    [("batch_name=a", "batch_name=b"), ("x", "y/z"), ("", ""), ("", "batch_name=b")],
)
def test_register_folder_picks_up_new_files_and_columns(
    spark, work, tmp_path, subfolders
):
    table_name = work.table("things")
    folder = str(tmp_path)
    for subfolder, query in zip(
        subfolders, ["SELECT 1 AS a", "SELECT 'x' AS b, 2 AS a"]
    ):
        spark.sql(query).write.parquet(f"{folder}/{subfolder}", mode="append")
        catalog.register_folder(spark, table_name, folder)
        assert spark.table(table_name).count() > 0
    files = set(tmp_path.rglob("*"))
    catalog.register_folder(spark, table_name, folder)
    assert count_rows(spark.table(table_name), "a", "b") == {(1, None): 1, (2, "x"): 1}
    assert set(tmp_path.rglob("*")) == files


def test_register_folder_rejects_name_conflicts_and_data_outside_partitions(
    spark, work, tmp_path
):
    table_name = work.table("things")
    df = spark.range(2)
    for folder in ("one", "other"):
        lake.write_batch(df, str(tmp_path / folder), "first")
    (tmp_path / "one/notes.txt").touch()
    catalog.register_folder(spark, table_name, str(tmp_path / "one"))
    assert catalog.partition_columns(spark, table_name) == [lake.BATCH_COLUMN]
    with pytest.raises(ValueError, match="already the name of"):
        catalog.register_folder(spark, table_name, str(tmp_path / "other"))
    df.write.parquet(str(tmp_path / "one"), mode="append")
    with pytest.raises(ValueError, match="outside the partitions"):
        catalog.register_folder(spark, table_name, str(tmp_path / "one"))


def test_open_table_recovers_table_dropped_from_catalog(spark, work):
    table_name = work.table("things")
    for size in (5, 2):
        catalog.replace_table(spark.range(size), table_name)
    spark.sql(f"DROP TABLE {table_name}")
    assert count_rows(catalog.open_table(spark, table_name)) == {0: 1, 1: 1}
    assert not catalog.discover_table(spark, work.table("absent"))


@pytest.mark.parametrize("partition", [None, "part"])
def test_failed_table_replacement_preserves_existing_rows(spark, work, partition):
    table_name = work.table("things")
    df = spark.range(4).selectExpr("id", "string(id % 2) AS part")
    catalog.replace_table(df, table_name, partition)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        catalog.replace_table(
            df.withColumn("id", F.expr("6 DIV (id - 3)")), table_name, partition
        )
    assert count_rows(spark.table(table_name)) == count_rows(df)
    spark.sql(f"DROP TABLE {table_name}")
    assert count_rows(catalog.open_table(spark, table_name)) == count_rows(df)
    catalog.replace_table(df.filter("id = 1"), table_name, partition)
    assert count_rows(spark.table(table_name)) == {(1, "1"): 1}


def test_quarantine_preserves_duplicates_and_is_idempotent(spark, tmp_path):
    for reasons, expected_added in [
        ("'a', 'a'", 2),
        ("'a', 'a'", 0),
        ("'a', 'a', 'b'", 1),
    ]:
        assert (
            quarantine(spark.sql(f"VALUES {reasons}").toDF("reason"), str(tmp_path))
            == expected_added
        )
    assert count_rows(spark.read.parquet(str(tmp_path)), "reason") == {"a": 2, "b": 1}


@pytest.fixture
def merged(spark, tmp_path):
    column_types = {"key": "int", "value": "string"}
    target = merge.MergedTable(spark, str(tmp_path / "table"), column_types, ["key"])
    target.merge(
        create_local_dataframe(
            spark, [(key, "old") for key in (1, 2, 3, None)], column_types
        )
    )
    return target


def test_merge_keeps_latest_row_per_key_before_and_after_compaction(spark, merged):
    for changes in (
        [(1, "newer"), (None, None), (4, "new")],
        [],
        [(1, "new")],
        [(1, "new")],
    ):
        merged.merge(create_local_dataframe(spark, changes, merged.types))
    expected = Counter([(1, "new"), (2, "old"), (3, "old"), (4, "new"), (None, None)])
    assert count_rows(merged.read()) == expected
    merge.MergedTable.at(spark, merged.folder).compact()
    assert count_rows(merged.read()) == expected and "Join" not in physical_plan(
        merged.read()
    )


@pytest.mark.parametrize("size", [1_000, 100_000])
def test_merge_writes_only_changed_rows(spark, tmp_path, size):
    target = merge.MergedTable(
        spark, str(tmp_path), {"id": "bigint", "new": "boolean"}, ["id"]
    )
    target.merge(spark.range(size).withColumn("new", F.lit(False)))
    files_before = set(tmp_path.rglob("*.parquet"))
    target.merge(spark.range(0, size, size // 100).withColumn("new", F.lit(True)))
    files_after = set(tmp_path.rglob("*.parquet"))
    assert (
        files_before < files_after
        and sum(pq.read_metadata(f).num_rows for f in files_after - files_before) == 100
    )
    assert count_rows(target.read(), "new") == {False: size - 100, True: 100}


def test_interrupted_merge_leaves_table_unchanged(spark, merged, monkeypatch):
    def write_partial_then_interrupt(df, folder, column):
        replace_partitions(df.filter("key = 1"), folder, column)
        raise InterruptedError

    replace_partitions = lake.replace_partitions
    changes = create_local_dataframe(spark, [(1, "new"), (2, "new")], merged.types)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lake, "replace_partitions", write_partial_then_interrupt)
        merged.merge(changes)
    assert count_rows(merged.read(), "value") == {"old": 4}
    merged.merge(changes.limit(0))
    assert count_rows(merged.read(), "value") == {"old": 4}
    merged.merge(changes)
    assert count_rows(merged.read(), "value") == {"old": 2, "new": 2}


def test_csv_round_trips_edge_case_text_with_spark_and_python_readers(spark, tmp_path):
    exact_values = {"lat": 0.1 + 0.2, "long": -1e-7, TRACT: "010100"}
    rows = [
        request(
            2**63 - 1 - n,
            "2024-03-10 02:30:00.000001",
            address=text,
            **exact_values,
            **{NEIGHBORHOOD: text},
        )
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    source_df = table(spark, "request_warehouse", rows)
    folder = write_csv_batch(source_df, str(tmp_path), at("2024-06-01 13:05:09"))
    assert folder.endswith("/2024-06-01_13-05-09")
    assert read_csv(spark, folder, BUSINESS_TYPES).count() == len(rows)
    assert count_rows(read_csv(spark, folder, BUSINESS_TYPES)) == count_rows(source_df)
    valid_df = select_valid_records(CsvExports.at(spark, str(tmp_path)).entries())
    assert count_rows(valid_df, "address") == Counter(EDGE_CASE_TEXTS)
    buffers = [
        io.StringIO(p.read_bytes().decode(), newline="")
        for p in Path(folder).glob("*.csv")
    ]
    assert Counter(
        row["address"] for buffer in buffers for row in csv.DictReader(buffer)
    ) == Counter(EDGE_CASE_TEXTS)


def test_read_csv_infers_schema_when_types_are_omitted(spark, tmp_path):
    write_csv(spark.sql("SELECT 1 AS a, 2.5 AS b, 'x,y' AS c"), str(tmp_path / "out"))
    assert count_rows(read_csv(spark, str(tmp_path / "out"))) == {(1, 2.5, "x,y"): 1}


@pytest.fixture(params=["sample", "awkward"])
def csv_files(request, sample_dir):
    if request.param == "sample":
        return load_sample_files(sample_dir, ".csv")
    # Synthetic exports that reproduce edge cases found in real ones.
    return {
        "a/b.csv": "\r\n".join(
            [
                "address,x,lat",
                '"a ""b"",\r\nc",007,-1',
                "",
                '"",,NaN',
                ' 5" pipe\\,-3,2.50',
                "",
            ]
        ),
        "ragged.csv": 'lat,"name"\n1\n1,2,3\n,\n,\n \nNULL,"x"',
        "wide.csv": f"big,none\n{'9' * 19},\n",
        "header.csv": "source,Source\n",
        "empty.csv": "",
    }


def parse_csv(content: str) -> tuple[list[str], list[dict], int]:
    header, *records = [
        r for r in csv.reader(io.StringIO(content, newline="")) if r
    ] or [[]]
    valid_rows = [
        dict(zip(header, fields)) for fields in records if len(fields) == len(header)
    ]
    return header, valid_rows, len(records) - len(valid_rows)


def test_csv_exports_are_parsed_with_per_file_headers(spark, csv_files):
    expected, malformed_counts = Counter(), Counter()
    for name, content in csv_files.items():
        _, valid_rows, malformed_counts[name] = parse_csv(content)
        expected.update(
            (name, *(row.get(c) or None for c in BUSINESS_COLUMNS))
            for row in valid_rows
        )
    exports = CsvExports(bucket(spark, csv_files | {"notes.csv.tmp": "lat\n1\n"}))
    assert count_rows(select_valid_records(exports.entries())) == expected
    assert (
        count_rows(select_malformed_records(exports.entries()), "file_name")
        == +malformed_counts
    )


def test_split_csv_read_matches_whole_file_read(spark, settings, tmp_path):
    # Synthetic exports with quoted values that span block boundaries and resemble CSV records.
    values = [
        "",
        "7",
        '5" pipe',
        '"a,b"',
        '""',
        '"\n\n"',
        '"x""\r\n"",y"',
        '",\n"',
        '"é\r"',
    ]
    values.append('"' + "1,2\n" * 40 + '"')
    rng = random.Random(0)
    for name, line_ending in {"a b+c%.csv": "\n", "windows.csv": "\r\n"}.items():
        rows = [
            ",".join(rng.choices(values, k=rng.choice([1, 2, 2, 3])))
            for _ in range(150)
        ]
        content = line_ending.join(["\N{BYTE ORDER MARK}", 'address,"lat"', *rows])
        (tmp_path / name).write_bytes(content.encode())
    (tmp_path / "small.csv").write_text("lat\n1\n")
    settings({"spark.sql.files.maxPartitionBytes": "150"})
    unsplit, split = (
        CsvExports.at(spark, str(tmp_path), max_bytes) for max_bytes in (1 << 20, 10)
    )
    assert (unsplit.files.count(), split.files.count()) == (3, 1)
    assert count_rows(split.entries()) == count_rows(unsplit.entries())
    assert count_rows(split.infer_types()) == count_rows(unsplit.infer_types())


def test_inferred_csv_types_fit_all_values(spark, csv_files):
    file_counts = Counter()
    values_by_column = defaultdict(list)
    expected = Counter()
    for header, valid_rows, _ in map(parse_csv, csv_files.values()):
        file_counts.update(header)
        for column in header:
            values_by_column[column] += [
                row[column] for row in valid_rows if row[column] not in ("", "NaN")
            ]
    for column, values in values_by_column.items():
        all_integers = values and all(re.fullmatch(r"-?[0-9]{1,18}", v) for v in values)
        all_numeric = all(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v) for v in values)
        data_type = "bigint" if all_integers else "double" if all_numeric else "string"
        has_leading_zeros = any(re.fullmatch(r"0[0-9]+", v) for v in values)
        expected[
            column, file_counts[column], len(values), data_type, has_leading_zeros
        ] += 1
    assert count_rows(CsvExports(bucket(spark, csv_files)).infer_types()) == expected


def test_flattened_geojson_matches_python_json_parser(spark, sample_dir):
    expected = Counter()
    for name, content in load_sample_files(sample_dir, ".geojson").items():
        try:
            features = json.loads(content)["features"]
        except ValueError:
            continue
        for feature_no, feature in enumerate(features):
            geometry_type = (feature.get("geometry") or {}).get("type")
            properties = feature.get("properties") or {}
            expected[
                name,
                feature_no,
                feature.get("id"),
                geometry_type,
                *map(properties.get, geojson.PROPERTIES),
            ] += 1
    assert expected
    assert count_rows(storage.flatten_features(spark, sample_dir)) == expected


def test_geojson_keeps_malformed_features_and_reports_unreadable_files(spark):
    features = [None, 5, {"id": "007", "properties": {"tract_int": "x", "name": ""}}]
    valid_json = json.dumps({"features": features})
    contents = {
        "whole": valid_json,
        "none": '{"features": []}',
        "cut": valid_json[:-1],
        "twice": valid_json * 2,
        "bare": "{}",
    }
    files = bucket(
        spark, {f"{name}.geojson": content for name, content in contents.items()}
    )
    feature_collections = geojson.parse_feature_collections(files)
    actual = count_rows(
        geojson.flatten_features(feature_collections), "feature_no", "id", "name"
    )
    assert actual == {(0, None, None): 1, (1, None, None): 1, (2, "007", ""): 1}
    unreadable = count_rows(
        geojson.select_unreadable_collections(feature_collections), "file_name"
    )
    assert set(unreadable) == {"cut.geojson", "twice.geojson", "bare.geojson"}


def test_feature_ids_follow_numeric_tract_order_and_rings_are_closed(spark, tmp_path):
    ring = box(0.0001, 0, 1, 1)
    geometries = {
        "10": polygon(ring[:4]),
        "9": multipolygon([ring]),
        "010": "junk",
        "9A": polygon(ring),
    }
    tracts = table(
        spark,
        "tract_boundaries",
        [{TRACT: c, "the_geom": g} for c, g in geometries.items()],
    )
    folder = str(tmp_path / "features")
    geojson.write_features(assign_feature_ids(tracts), folder)
    rows_by_tract = {
        row[TRACT]: row for row in geojson.read_features(spark, folder).collect()
    }
    summary = {
        code: (r.object_id, r.geometry_type, r.positions)
        for code, r in rows_by_tract.items()
    }
    assert summary == {
        "9": ("0", "MultiPolygon", 5),
        "010": ("1", None, None),
        "10": ("2", "Polygon", 5),
    }
    assert json.loads(rows_by_tract["010"].feature)["geometry"] is None
    assert json.loads(rows_by_tract["10"].feature) == {
        "type": "Feature",
        "id": "10",
        "properties": {
            "name": None,
            NEIGHBORHOOD: None,
            "tract_int": 10,
            "object_id": "2",
        },
        "geometry": {"type": "Polygon", "coordinates": [ring]},
    }


@pytest.mark.parametrize(
    "plan", [dashboard.choropleth_tracts, dashboard.choropleth_neighborhoods]
)
def test_each_choropleth_value_matches_one_exported_feature(
    spark, sample_dir, tmp_path, plan
):
    choropleth_df = plan(spark, sample_dir, str(tmp_path / "features")).dropna(
        subset="object_id"
    )
    lines = spark.read.text(str(tmp_path / "features")).collect()
    features = [(row.category, json.loads(row.value)) for row in lines]
    feature_counts = Counter(
        (category, f["id"], f["properties"]["object_id"]) for category, f in features
    )
    value_keys = set(count_rows(choropleth_df, "category", TRACT, "object_id"))
    assert (
        value_keys
        and value_keys <= set(feature_counts)
        and set(feature_counts.values()) == {1}
    )


def test_geojson_export_preserves_coordinate_precision(spark, sample_dir):
    tracts = pq.read_table(f"{sample_dir}/tract_boundaries.parquet").to_pylist()
    geometries = {tract[TRACT]: tract["the_geom"] for tract in tracts}
    exported = (
        dashboard.geojson_export(spark, sample_dir)
        .dropna(subset="geometry_type")
        .collect()
    )
    assert len(exported) > 100

    def get_closed_rings(geometry: dict) -> list:
        parts = geometry["coordinates"]
        rings = (
            parts
            if geometry["type"] == "Polygon"
            else [r for part in parts for r in part]
        )
        return [ring if ring[0] == ring[-1] else ring + ring[:1] for ring in rings]

    for row in exported:
        actual = json.loads(row.feature)["geometry"]
        expected = json.loads(geometries[row[TRACT]])
        assert (actual["type"], get_closed_rings(actual)) == (
            expected["type"],
            get_closed_rings(expected),
        )
