"""Generate a small synthetic city dataset in which nearly every value is an edge case.

All text here, including the malformed JSON and CSV, is synthetic test data.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.builders import box, multipolygon, polygon
from tractwise.schema import (
    FEED_COLUMNS,
    REQUEST_ID,
    NEIGHBORHOOD,
    REQUESTED_AT,
    TRACT,
    UPDATED_AT,
)

NAN, INF = float("nan"), float("inf")
START = datetime(2024, 1, 27)
SKIPPED_BY_DAYLIGHT_SAVING = datetime(2024, 3, 10, 2, 30, 0, 999999)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "NaN",
    'a "b", c',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "#é🚧",
]
SERVICES = [
    None,
    "Sewer Issues",
    "sewer issues",
    "Encampments",
    "Child Request",
    "50%_off",
    "Noise",
]
AGENCIES = [None, "", "DPW", "DPW Paving", " DPW", "dpw", "D%W x", "PUC Water"]
TRACTS = [
    None,
    "",
    "010100",
    "10100",
    "0202",
    "303",
    "404",
    "505",
    "9A",
    "77\n",
    "9" * 19,
    "606",
]
NEIGHBORHOODS = [None, "", "Hill", "hill", "Éast", "Zed"]
ADDRESSES = [
    *(
        None,
        "",
        "  ",
        "No Specific Address",
        "INTERSECTION of A and B",
        "12",
        "12 ",
        ", 12 OAK ST",
    ),
    *(
        "12 OAK ST",
        "12 oak st",
        " 12  OAK ST , UNIT 4",
        "12 OAKS ST",
        "12 OK S",
        "012 OAK ST",
    ),
    *(
        "7 ÉLAN WAY",
        "7 élan way",
        "7 ELAN WY",
        "7 A",
        "7 BCD",
        "9 PINE ST",
        "9 SPINE STS",
    ),
]


def tables(seed: int) -> dict[str, list[dict]]:
    random = Random(seed)
    run_times = [
        SKIPPED_BY_DAYLIGHT_SAVING,
        *(START + timedelta(days) for days in (5, 41, 42, 80)),
    ]
    lake_rows = _generate_requests(random, range(150, 400), 330, days=60)
    return {
        "request_warehouse": _generate_requests(random, range(1, 300), 520, days=50),
        "request_lake": [
            row | {"landed_at": random.choice(run_times)} for row in lake_rows
        ],
        "request_feed": [
            r | {"fetched_at": random.choice(run_times)}
            for r in _generate_records(random, 400)
        ],
        "feed_pages": _generate_pages(random, run_times),
        "address_points": [
            {
                "point_id": point_id,
                "address": random.choice(ADDRESSES[::2]),
                **_random_coordinates(random),
            }
            for point_id in random.sample(range(100), 30)
        ],
        "tract_boundaries": [
            {
                TRACT: tract,
                "name": random.choice(EDGE_CASE_TEXTS),
                NEIGHBORHOOD: neighborhood,
                "the_geom": geometry,
            }
            for tract, neighborhood, geometry in zip(
                TRACTS[1:], NEIGHBORHOODS * 2, _build_geometries()
            )
        ],
        "area_layers": [
            {
                "area_id": n,
                "layer": "abc"[n // 6],
                "area_name": EDGE_CASE_TEXTS[n % 3],
                "the_geom": geometry,
            }
            for n, geometry in enumerate(_build_geometries()[:3] + _build_geometries())
        ],
        "zoning_parcels": [
            {
                "parcel_id": parcel_id,
                "zoning": random.choice(EDGE_CASE_TEXTS),
                "the_geom": geometry,
            }
            for parcel_id, geometry in enumerate(
                _build_geometries()
                + [_random_parcel_polygon(random) for _ in range(150)]
            )
        ],
        "category_rules": _rules(),
        "weather_reports": _generate_weather_reports(random),
        "map_selections": _generate_selections(random),
    }


def _random_timestamp(random: Random, days: int) -> datetime | None:
    base_time = START + timedelta(
        days=random.randrange(days), hours=random.choice([0, 0, 6, 23])
    )
    jitter = timedelta(microseconds=random.choice([0, 0, 1, -1, 900_000]))
    return random.choices(
        [base_time + jitter, SKIPPED_BY_DAYLIGHT_SAVING, None], [18, 1, 1]
    )[0]


def _random_coordinates(random: Random) -> dict:
    grid_point = (
        40 + random.randrange(-1, 10) / 2,
        -100 + random.randrange(-1, 10) / 2,
    )
    cluster_point = (41.25 + random.gauss(0, 3e-4), -98.75 + random.gauss(0, 3e-4))
    invalid = [
        (NAN, NAN),
        (None, -99.0),
        (41.0, None),
        (41.0, NAN),
        (INF, -99.0),
        (-99.0, 41.0),
    ]
    extreme = [
        (90.0, 5.0),
        (90.0, -70.0),
        (50.0, 180.0),
        (50.0, -179.9999),
        (1.0, 0.0),
        (-1.0, -0.0),
    ]
    missing = [(0.0, 0.0), (-0.0, 0.0), (-0.5, None)]
    candidates = [
        grid_point,
        cluster_point,
        *map(random.choice, (invalid, extreme, missing)),
    ]
    return dict(zip(("lat", "long"), random.choices(candidates, [5, 5, 1, 1, 3])[0]))


def _random_request(random: Random, ids: range, days: int) -> dict:
    closed_date = (_random_timestamp(random, days + 10) or START).isoformat()
    return {
        **{name: random.choice(EDGE_CASE_TEXTS) for name in (*FEED_COLUMNS, "name")},
        REQUEST_ID: random.choice(ids),
        REQUESTED_AT: _random_timestamp(random, days),
        UPDATED_AT: _random_timestamp(random, 2),
        "closed_date": random.choice(
            [closed_date] * 4 + [None, "", "2024-06-31T00:00:00", closed_date + "\n"]
        ),
        "status_description": random.choice([None, "Open", "Closed"]),
        "agency_responsible": random.choice(AGENCIES),
        "service_name": random.choice(SERVICES),
        "address": random.choice(ADDRESSES),
        **_random_coordinates(random),
        TRACT: random.choice(TRACTS),
        NEIGHBORHOOD: random.choice(NEIGHBORHOODS),
    }


def _generate_requests(random: Random, ids: range, count: int, days: int) -> list[dict]:
    """Generate request rows, including exact duplicates and copies that differ in one column."""
    rows = [_random_request(random, ids, days) for _ in range(count)]
    for row in random.sample(rows, count // 2):
        column, value = random.choice(list(_random_request(random, ids, days).items()))
        rows.append(random.choice([row, row | {column: value}, row | {column: value}]))
    return rows + [
        _random_request(Random(seed), range(150, 300), 50) for seed in range(40)
    ]


def _generate_records(random: Random, count: int) -> list[dict]:
    malformed_values = {
        REQUEST_ID: [None, "", " 5", "5\n", "-5", "5.0", "٥", "9" * 19],
        REQUESTED_AT: [
            "",
            "2024-02-30T00:00:00",
            "2024-05-01 00:00:00",
            "2024-05-01T24:00:00",
        ],
        UPDATED_AT: [
            "2024-05-01",
            "2024-05-01T00:00:00Z",
            "2024-05-01T00:00:00.1234567",
        ],
        "lat": ["", "nan", "4e1", "+41", "41.", ".5"],
        "long": ["-99 ", "Infinity"],
    }
    records = []
    for row in _generate_requests(random, range(250, 700), count, days=90):
        record = {name: _to_json_text(row[name]) for name in FEED_COLUMNS}
        corrupt_columns = [name for name in malformed_values if random.random() < 0.03]
        records.append(
            record
            | {name: random.choice(malformed_values[name]) for name in corrupt_columns}
        )
    return records


def _to_json_text(value: object) -> str | None:
    if isinstance(value, datetime):
        return value.isoformat()
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _generate_pages(random: Random, run_times: list[datetime]) -> list[dict]:
    extra_fields = [
        {},
        {":@region": "4"},
        {"Lat": True},
        {"point": {"z": [1, 2.5], "a": "é"}, "source": 7},
    ]
    records = []
    for record in _generate_records(random, 200):
        fields = list((record | random.choice(extra_fields)).items())
        records.append(
            dict(random.sample(fields, len(fields) - (random.random() < 0.3)))
        )
    bodies = [
        json.dumps(records[start::9], indent=start % 2 or None) for start in range(9)
    ]
    bodies += [
        bodies[0],
        bodies[1][:-1],
        bodies[2] + "]",
        json.dumps(records[0]),
        "[]",
        " [ {} ] ",
    ]
    bodies += [
        None,
        "",
        "null",
        "<html>",
        "[{'a': 1}]",
        *(json.dumps([records[0], x]) for x in (1, None)),
    ]
    return [
        {"page_id": page_id, "fetched_at": random.choice(run_times), "body": body}
        for page_id, body in enumerate(bodies)
    ]


def _build_geometries() -> list[str | None]:
    diamond = [[-98, 40], [-96, 42], [-98, 44], [-100, 42]]
    sawtooth = [[-100 + step / 8, 43 + step % 2] for step in range(33)] + [
        [-96, 42.5],
        [-100, 42.5],
    ]
    return [
        polygon(box(-100, 40, -98, 42), box(-99.5, 40.5, -99, 41.5)),
        polygon(box(-98, 40, -96, 42)[::-1]),
        multipolygon(
            [box(-100, 42, -99, 43)], [box(-97, 43, -96, 44)], [box(-97, 43, -95, 45)]
        ),
        polygon([[*position, 12.5] for position in diamond]),
        polygon(sawtooth),
        polygon([[-99, 41]] * 4),
        None,
        polygon(box(-100, 40, -96, 44))[:-1],
        polygon(box(-100, 40, -96, 44), diamond[:3]),
        multipolygon([box(-100, 40, -96, 44)], []),
        polygon(diamond + [[-99]]),
        polygon(diamond + [[-99, None]]),
        json.dumps({"type": "MultiLineString", "coordinates": [diamond]}),
        multipolygon(),
    ]


def _random_parcel_polygon(random: Random) -> str:
    west = -98.75 + random.randrange(-5, 5) * 1e-4
    south = 41.25 + random.randrange(-5, 5) * 1e-4
    return polygon(box(west, south, west + 1e-4, south + 1e-4)[: random.choice([4, 5])])


def _rules() -> list[dict]:
    rules = [
        (9, "service_name", "Sewer Issues", "loses"),
        (1, "service_name", "Sewer Issues", "weather_related"),
        (2, "service_name", "Encampments", "homeless_related"),
        (3, "service_name", "Child Request", "health_related"),
        (4, "service_name", "50%_off", "a fifth/one"),
        (5, "agency_responsible", "DPW P", "paving"),
        (6, "agency_responsible", "D%W", "literal"),
        (7, "agency_responsible", "DPW", "dpw"),
        (8, "agency_responsible", "P", "short"),
        (10, "agency_responsible", "PUC", "loses"),
    ]
    return [
        dict(zip(("rule_id", "applies_to", "match_text", "category"), rule))
        for rule in rules
    ]


def _generate_weather_reports(random: Random) -> list[dict]:
    def random_measurement() -> float | None:
        return random.choices(
            [random.randrange(200) / 10, None, NAN, INF], [17, 1, 1, 1]
        )[0]

    days = [START + timedelta(random.randrange(-3, 50)) for _ in range(250)]
    return [
        {
            "report_id": report_id,
            "weather_date": day.date(),
            "kind": random.choice(["observed", "forecast"]),
            "issued_at": day
            + timedelta(microseconds=random.choice([-(10**10), -1, 0, 10**11])),
            "temperature_c": random_measurement(),
            "precipitation_mm": random_measurement(),
            "sun_hours": None,
            "daylight_hours": 12.1,
        }
        for report_id, day in enumerate(days)
    ]


def _generate_selections(random: Random) -> list[dict]:
    object_id_lists = [
        None,
        [],
        [None],
        ["99"],
        ["00"],
        ["0"],
        ["1", "1", None],
        ["2", "5"],
        ["3", "4", "0"],
    ]
    trend_slices = ["agency_categories", NEIGHBORHOOD, "service_categories"]
    return [
        {
            "selection_id": selection_id,
            "category": random.choice(
                ["all", "all", "other", "health_related", "unknown"]
            ),
            "area_level": random.choice([TRACT, NEIGHBORHOOD, "anything"]),
            "trend_slice": random.choice(trend_slices * 3 + [TRACT]),
            "window_size": random.choice([1, 2, 3, 7, 30, 0, -1, 2**31 - 1]),
            "object_ids": random.choice(object_id_lists),
        }
        for selection_id in range(60)
    ]
