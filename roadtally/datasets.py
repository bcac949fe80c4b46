"""Stored dataset definitions: names, comments, properties and file layout."""

from dataclasses import replace

from roadtally.sources.tables import Dataset

STREAMING_TABLE = "streaming_table"

HOLIDAYS = Dataset(
    "holidays", "Holidays and residual travel dates that weekday counts leave out"
)

BRONZE = Dataset(
    "bronze", "Raw five-minute sensor records, as delivered", kind=STREAMING_TABLE
)

SITE_DAY_AGGREGATES = Dataset(
    "site_day_tallies",
    "Running sums and seen-slot bitmaps of every site-day, from which silver is refreshed",
    date_column="service_date",
)

SILVER = Dataset(
    "silver",
    "Traffic counts per site, service date and period on complete non-holiday study days",
    properties={"quality": "silver"},
    date_column="service_date",
)

# Silver layout for a job that always overwrites the whole table and so needs no date partitions.
SILVER_BY_MONTH = replace(
    SILVER, date_column=None, partition_by=("year", "month_number")
)

GOLD = Dataset(
    "gold",
    "Sample-weighted average count per site over the study's complete non-holiday days",
    properties={"quality": "gold"},
)

NAMESPACE = Dataset(
    "_namespace", "Where SQL finds the four published datasets", kind="setting"
)

EXPECTATION_COUNTS = Dataset(
    "expectation_counts",
    "How many site-days passed and failed each expectation of silver",
)

EXPECTATION_HISTORY = Dataset(
    "expectation_history",
    "How all candidates for silver fared with its expectations, per update",
)

CHECKED_RECORDS = Dataset(
    "checked_records",
    "Raw records cut down to the counted columns, the usable ones apart from the quarantined",
    partition_by=("disposition",),
)

INCOMPLETE_DAYS = Dataset(
    "incomplete_days", "Site-days that the completeness gate drops, and why"
)

QUARTER_HOURS = Dataset(
    "quarter_hours",
    "Traffic counts per site and clock quarter-hour",
    date_column="service_date",
)

NETWORK_EXPORT = Dataset(
    "network_export",
    "Average weekday counts with each station's name, position and lanes",
)

BASE_READINGS = Dataset(
    "first_readings",
    "The winning version of each reading when its service date was last written as a whole",
    date_column="service_date",
)

CORRECTED_READINGS = Dataset(
    "corrected_readings",
    "The readings that later deliveries have added to the first, or replaced in it",
    date_column="service_date",
)

UNIDENTIFIED_READINGS = Dataset(
    "unidentified_readings", "Delivered rows that lack a timestamp or a station"
)

DISTINCT_READINGS = Dataset(
    "distinct_readings",
    "Each distinct reading once, however often it was sent",
    kind=STREAMING_TABLE,
    date_column="service_date",
)

ROLLING_FLOW = Dataset(
    "rolling_flow",
    "Mainline flow per freeway and direction in sliding windows",
    kind=STREAMING_TABLE,
    date_column="window_date",
)

REPORTING_SESSIONS = Dataset(
    "reporting_sessions",
    "Each station's unbroken spells of usable reporting",
    kind=STREAMING_TABLE,
    date_column="end_date",
)

STATION_STATUS = Dataset(
    "station_status",
    "Whether each station is reporting, silent or sending only unusable records",
    kind=STREAMING_TABLE,
)
