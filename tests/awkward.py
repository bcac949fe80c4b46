"""A small archive covering the edge cases that the jobs must handle.

All data is synthetic, and the data quality issues are injected deliberately.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import (
    HOLIDAY_FIELDS,
    INVENTORY_FIELDS,
    READING_FIELDS,
    SLOT_DURATION,
    DEFAULT_SITE,
    Row,
    at,
    make_full_day,
    on,
    reading,
    make_series,
    table,
)

DATES = [
    *(date(2025, 9, day) for day in (1, 2, 3, 4, 5, 6, 8, 9, 30)),
    *(date(2025, 10, day) for day in (1, 2, 13, 20, 21, 30, 31)),
]
SHARED_STATION_ID = 999999
SITES = [
    {"station": 1},
    {"station": 2, "lane_type": "OR", "station_length": None},
    {"station": 3, "lane_type": "FR", "station_length": None},
    {"station": 4},
    {"station": 5, "direction_of_travel": "S"},
    {"station": 6, "direction_of_travel": "S", "district": None},
    {"station": 7, "freeway": None, "direction_of_travel": " n", "lane_type": "ml"},
    {"station": -8, "district": 7, "station_length": 0.0},
    {"station": SHARED_STATION_ID, "district": 7},
    {
        "station": SHARED_STATION_ID,
        "district": 7,
        "freeway": 5,
        "direction_of_travel": None,
    },
]


def write_edge_case_archive(output_dir: Path) -> None:
    rng = random.Random(7)
    base_rows = [
        row
        for site in SITES
        for day in DATES
        for row in _generate_site_day(rng, site, day)
    ]
    late_rows = [row for row in base_rows if row.pop("late", False)]
    on_time_rows = [
        row for row in base_rows if not any(row is late_row for late_row in late_rows)
    ]
    rows = [*on_time_rows, *_make_edge_case_rows()]
    rng.shuffle(rows)
    november_rows = [row for row in rows if row["source_folder"] == "2025/11"]
    repeated_hour = make_series("2025-11-02 01:00", range(12)) * 2
    november_readings = [
        row | {"truck_flow": rng.choice([None, 0.0, 3.0])}
        for row in november_rows + repeated_hour
    ]
    tables = {
        "station_readings": table(
            row for row in rows if row["source_folder"] != "2025/11"
        ),
        "late_readings": table(_generate_late_rows(rng, late_rows, on_time_rows)),
        "november_readings": table(
            november_readings, READING_FIELDS | {"truck_flow": pa.float64()}
        ),
        "station_inventory": table(_make_inventory(), INVENTORY_FIELDS),
        **_make_reference_tables(),
    }
    for name, arrow_table in tables.items():
        pq.write_table(
            arrow_table, output_dir / f"{name}.parquet", row_group_size=20_000
        )


def _generate_site_day(rng: random.Random, site: Row, day: date) -> list[Row]:
    """Generate one day of readings for a site, with at most one type of injected defect."""
    base_flow = rng.choice([1, 1, 1, 1, 1, 1, 4]) * (40 + abs(site["station"]) % 9)
    rows = make_full_day(day, **site)
    for slot, row in enumerate(rows):
        flow = rng.randint(0, base_flow) + (base_flow if 150 <= slot < 192 else 0)
        lane_1_flow = rng.randint(0, flow)
        row |= {
            "total_flow": float(flow),
            "samples": rng.randint(1, 40),
            "percent_observed": rng.choice([None, 100.0, 100.0, 100.0, 50.0]),
            "avg_speed": rng.choice([None, 0.0, 20.5, 44.0, 61.0, 68.25]),
            "lane_1_flow": lane_1_flow,
            "lane_2_flow": rng.choice([flow - lane_1_flow] * 20 + [None, 0]),
        }
    index = rng.choice([0, 35, 143, 284, rng.randrange(280)])
    gap_length = rng.randint(1, 4)
    match rng.randrange(20):
        case 0 | 1:
            del rows[index : index + gap_length]
        case 2:
            rows[index] |= rng.choice(
                [{"samples": 0}, {"samples": None}, {"total_flow": None}]
            )
        case 3:
            rows += [rows[index].copy(), rows[index + 1] | {"total_flow": 500.0}]
        case 4:
            rows.append(
                rows[index]
                | {"timestamp": rows[index]["timestamp"] + SLOT_DURATION / 3}
            )
        case 5:
            drift = rng.choice([timedelta(seconds=37), timedelta(microseconds=1)])
            rows = [row | {"timestamp": row["timestamp"] + drift} for row in rows]
        case 6:
            rows[108:] = [row | {"station_length": 0.75} for row in rows[108:]]
        case 7:
            rows = [row | {"station_length": 0.75} for row in rows]
        case 8:
            rows[index : index + 15] = [
                row | {"total_flow": 7.0} for row in rows[index : index + 15]
            ]
        case 9 if day.month == 9:
            rows[index]["late"] = True
    return rows


def _make_edge_case_rows() -> list[Row]:
    wrong_folder = {"source_folder": "2025/09"}
    off_grid_day = make_full_day("2025-09-04", station=13)
    off_grid_day[0]["timestamp"] = at("2025-09-04 07:02")
    return [
        *make_full_day("2025-09-03", station=None),
        *make_full_day("2025-09-03", 0, station=11, district=9, percent_observed=None),
        *make_full_day("2025-09-04", 0, station=11, district=9, percent_observed=None),
        *make_full_day("2025-09-03", -3, station=12, district=10),
        *make_full_day("2025-09-03", station=14, samples=0, district=11),
        *off_grid_day,
        *[reading("2025-09-04 08:00", station=SHARED_STATION_ID, district=7)] * 15_000,
        *make_series("2025-09-09 02:30", [5] * 6 + [5] * 6, station=15),
        *make_series("2025-09-10 02:20:10", [5] * 20, station=15),
        reading("2025-09-10 02:20:05", station=15),
        reading("2025-09-10 03:55:20", station=15),
        reading("2025-09-11 10:00", station=16),
        reading("2025-09-11 10:30", station=16),
        reading("2025-09-11 11:00:00.000001", station=16),
        reading("2025-08-31 23:55", station=16, **wrong_folder),
        reading("1969-12-31 02:59:59", station=17, **wrong_folder),
        reading(None, district=None),
        reading(None, station=None, samples=-1, total_flow=None),
    ]


def _generate_late_rows(
    rng: random.Random, late_rows: list[Row], on_time_rows: list[Row]
) -> list[Row]:
    existing_rows = rng.sample(
        [row for row in on_time_rows if row["source_folder"] != "2025/11"], 24
    )
    rows = [
        *late_rows,
        *existing_rows[:6],
        *(
            row | {"total_flow": flow}
            for row in existing_rows[6:12]
            for flow in (1.0, 2.0, None)
        ),
        *(row | {"samples": 0} for row in existing_rows[12:18]),
        *(
            row | {"timestamp": row["timestamp"] + SLOT_DURATION / 2}
            for row in existing_rows[18:]
        ),
        *make_full_day("2025-10-02", station=21),
        reading(None),
        reading("2025-10-02 10:00", station=None),
    ]
    return [row | {"delivered_at": at("2025-11-15 06:00")} for row in rows]


def _make_inventory() -> list[Row]:
    postmiles = {1: 1.0, 2: 1.5, 3: 2.0, 4: 2.0, 5: 1.0, 6: 3.0, 7: None, -8: 4.5}
    defaults = {
        "valid_from": on("2024-01-01"),
        "lanes": 3,
        "station_name": ' Made-up "Rd", Café ',
    }
    entries = [
        DEFAULT_SITE | site | defaults | {"postmile": postmiles[site["station"]]}
        for site in SITES[:8]
    ]
    entries += [
        entries[0] | {"valid_from": on("2025-09-04"), "lanes": 0, "district": None},
        entries[0]
        | {"valid_from": on("2025-09-04"), "lanes": None, "station_length": 0.75},
        entries[3] | {"valid_from": on("2025-12-01"), "postmile": 9.0},
        entries[3] | {"station": 11, "valid_from": on("2025-09-04"), "postmile": 4.5},
        entries[1] | {"station": 30, "postmile": 3.0},
    ]
    return [entry | {"entry_id": 100 - 7 * n % 50} for n, entry in enumerate(entries)]


def _make_reference_tables() -> dict[str, pa.Table]:
    holidays = [
        ("2025-09-01", "Made-up Day", "Actual"),
        ("2025-09-01", "Made-up Day", "Actual"),
        ("2025-09-02", " Día inventado ", "Residual"),
        ("2025-09-06", "Made-up Saturday", "Observed"),
        ("2025-10-13", "Made-up Monday", "Residual"),
        ("2025-10-13", "Made-up Monday", "actual"),
        ("2025-12-25", "Made-up Winter Day", "Actual"),
    ]
    windows = [
        (
            "midweek",
            on("2025-09-01"),
            on("2025-10-31"),
            ["Tuesday", "Wednesday", "Wednesday"],
        ),
        ("one day", on("2025-09-04"), on("2025-09-04"), ["Thursday", None]),
        ("lower case", on("2025-09-01"), on("2025-10-31"), ["monday"]),
        ("backwards", on("2025-10-31"), on("2025-09-01"), ["Monday"]),
        ("no days", on("2025-09-01"), on("2025-10-31"), []),
    ]
    bands = [
        (1, "a", "peak", 420, 540),
        (2, "a", "night", 1320, 240),
        (3, "b", "peak", 480, 485),
    ]
    bands += [(4, "b", "to midnight", 1380, 0), (5, "b", "nearly all", 185, 180)]
    reviews = [
        (n, 1 + n % 4, DATES[n % len(DATES)], (0, 1, 0, None, 0)[n % 5])
        for n in range(1, 40)
    ]

    def make_table(rows: list[tuple], **fields: pa.DataType) -> pa.Table:
        return table((dict(zip(fields, row)) for row in rows), fields)

    string = pa.string()
    int64 = pa.int64()
    int32 = pa.int32()
    date32 = pa.date32()
    string_list = pa.list_(string)
    return {
        "holiday_list": make_table(holidays, **HOLIDAY_FIELDS),
        "study_windows": make_table(
            windows,
            analysis_period=string,
            first_date=date32,
            last_date=date32,
            days_of_week=string_list,
        ),
        "period_bands": make_table(
            bands,
            band_id=int64,
            scheme=string,
            band_name=string,
            start_minute=int32,
            end_minute=int32,
        ),
        "day_reviews": make_table(
            reviews, review_id=int64, station=int64, service_date=date32, faulty=int32
        ),
    }
