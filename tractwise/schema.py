"""Column names and table schemas shared by all jobs.

Each row is one *version* of a request: the same ID can recur with identical or updated values.
Timestamps have no time zone.
"""

from collections.abc import Mapping

REQUEST_ID = "service_request_id"
REQUESTED_AT = "requested_datetime"
UPDATED_AT = "updated_datetime"
TRACT = "tractce"
NEIGHBORHOOD = "neighborhoods_analysis_boundaries"

DATE = "requested_date"
WEEKDAY = "day_of_week"
WEEK = "week_end_date"
MONTH = "month_end_date"
SERVICE_CATEGORY = "service_categories"
AGENCY_CATEGORY = "agency_categories"
REQUEST_COUNT = "daily_requests"

# Feed columns in source order, with their data types after validation.
FEED_TYPES = {
    REQUEST_ID: "bigint",
    REQUESTED_AT: "timestamp_ntz",
    "closed_date": "string",
    UPDATED_AT: "timestamp_ntz",
    "status_description": "string",
    "status_notes": "string",
    "agency_responsible": "string",
    "service_name": "string",
    "service_subtype": "string",
    "service_details": "string",
    "address": "string",
    "street": "string",
    "supervisor_district": "string",
    "neighborhoods_sffind_boundaries": "string",
    "police_district": "string",
    "point": "string",
    "source": "string",
    "bos_2012": "string",
    "media_url": "string",
    "lat": "double",
    "long": "double",
}
FEED_COLUMNS = tuple(FEED_TYPES)

# Columns that describe a request's status.
STATUS_COLUMNS = (
    REQUESTED_AT,
    UPDATED_AT,
    "closed_date",
    "status_description",
    "status_notes",
    "agency_responsible",
    "service_name",
)

# Columns added to a request by the spatial join to its tract.
TRACT_COLUMNS = (TRACT, "name", NEIGHBORHOOD)

BUSINESS_TYPES = FEED_TYPES | dict.fromkeys(TRACT_COLUMNS, "string")
BUSINESS_COLUMNS = tuple(BUSINESS_TYPES)

LAKE_TYPES = BUSINESS_TYPES | {"landed_at": "timestamp_ntz"}
RECORD_TYPES = dict.fromkeys(FEED_COLUMNS, "string") | {"fetched_at": "timestamp_ntz"}
PAGE_TYPES = {"page_id": "bigint", "fetched_at": "timestamp_ntz", "body": "string"}

WEATHER_MEASURES = ("temperature_c", "precipitation_mm", "sun_hours", "daylight_hours")


def to_ddl(types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a Spark DDL schema string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in types.items())


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"
