"""Column groups shared by all datasets.

A *site* is a station together with the attributes it reported. Attributes are compared with exact,
null-safe equality, so a station whose length is corrected becomes a second site.
"""

from roadtally.study import ServiceDay

SITE_ATTRIBUTES = (
    "district",
    "freeway",
    "direction_of_travel",
    "lane_type",
    "station_length",
)
SITE_COLUMNS = ("station", *SITE_ATTRIBUTES)
SITE_DAY_COLUMNS = ("service_date", *SITE_COLUMNS)
ROAD_COLUMNS = ("freeway", "direction_of_travel")
RECORD_COLUMNS = (
    "timestamp",
    *SITE_COLUMNS,
    "samples",
    "percent_observed",
    "total_flow",
)
OBSERVATION_COLUMNS = (
    "average_percent_observed",
    "minimum_percent_observed",
    "first_timestamp",
    "last_timestamp",
)

MAINLINE = "ML"
ON_RAMP = "OR"
OFF_RAMP = "FR"


def site_day_measures(day: ServiceDay) -> list[str]:
    """Return the names of all site-day measure columns, in output order."""
    return [
        *(span.count for span in day.spans),
        *(span.samples for span in day.spans),
        *(span.periods for span in day.spans),
        *OBSERVATION_COLUMNS,
    ]
