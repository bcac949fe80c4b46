"""Score station-days for detector faults using a model trained on technicians' labels."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, greatest

from roadtally.functions.expressions import alias_columns, over
from roadtally.functions.robust import binned_median
from roadtally.sources.folders import materialize
from roadtally.study import STANDARD_DAY, ServiceDay

STATION_DAY = ("station", "service_date")
SYMPTOMS = ("stuck", "dead", "spike", "undercount", "overcount")
FEATURES = (*SYMPTOMS, "strongest")

# Additive smoothing for ratios, in vehicles, so noise on a low-volume ramp is not flagged as a fault.
NOISE_THRESHOLD = 5
# A zero-flow hour is a symptom only if its typical volume is at least this many vehicles.
BUSY_HOUR_THRESHOLD = 10


def fault_symptoms(records_df: DataFrame, day: ServiceDay = STANDARD_DAY) -> DataFrame:
    """Score each of ``SYMPTOMS`` from 0 to 1 per station-day, with the maximum as ``strongest``.

    Each hour is compared with the station's weekday or weekend median for that hour. The daily
    level is compared with all stations on that date, so a holiday is not flagged as an undercount.
    """
    daily_df = materialize(_summarize_days(_summarize_hours(records_df, day), day))
    date_levels_df = daily_df.groupBy("service_date").agg(
        *alias_columns(common_level=binned_median("level"))
    )
    magnitudes = {
        "stuck": "stuck_hours",
        "dead": "dead_hours",
        "spike": "2 * (spike - ln(1.5))",
        "undercount": "3 * (common_level - level)",
        "overcount": "3 * (level - common_level)",
    }
    scores = {
        name: f"-expm1(-greatest({magnitude}, 0))"
        for name, magnitude in magnitudes.items()
    }
    symptoms_df = daily_df.join(date_levels_df, "service_date").select(
        *STATION_DAY, *alias_columns(**scores)
    )
    return symptoms_df.withColumn("strongest", greatest(*SYMPTOMS))


def get_latest_labels(reviews_df: DataFrame) -> DataFrame:
    """Return the latest conclusive label for each station-day: 1 for faulty, 0 for healthy."""
    grouped_reviews = reviews_df.filter("faulty IN (0, 1)").groupBy(*STATION_DAY)
    return grouped_reviews.agg(*alias_columns(verdict="max_by(faulty, review_id)"))


def score_faults(
    symptoms_df: DataFrame, labels_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Train on labels before ``start_date`` and score station-days from then through ``end_date``.

    The logistic regression coefficients are constrained to be non-negative, so a few wrong labels
    cannot invert a symptom's effect. Unless the training data contains both classes, the score
    falls back to the strongest symptom.
    """
    station_days_df = materialize(
        symptoms_df.join(labels_df, list(STATION_DAY), "left")
    )
    train_df = station_days_df.filter(
        f"service_date < DATE '{start_date}' AND verdict IS NOT NULL"
    )
    score_expr = "strongest"
    if train_df.selectExpr("min(verdict) < max(verdict)").first()[0]:
        estimator = LogisticRegression(
            labelCol="verdict",
            regParam=0.01,
            standardization=False,
            lowerBoundsOnCoefficients=Matrices.dense(
                1, len(FEATURES), [0.0] * len(FEATURES)
            ),
            tol=1e-4,
        )
        model = estimator.fit(
            train_df.withColumn("features", array_to_vector(array(*FEATURES)))
        )
        weights = zip(model.coefficients.toArray().tolist(), FEATURES)
        logit_terms = "".join(f" + {weight!r}D * {name}" for weight, name in weights)
        score_expr = f"1 / (1 + exp(-({model.intercept!r}D{logit_terms})))"
    scoring_df = station_days_df.filter(
        f"service_date >= DATE '{start_date}' AND service_date <= DATE '{end_date}'"
    )
    return scoring_df.selectExpr(
        *STATION_DAY, "verdict", f"round({score_expr}, 6) AS fault_score"
    )


def _summarize_hours(records_df: DataFrame, day: ServiceDay) -> DataFrame:
    """Aggregate records to one row per station, date and hour."""
    return records_df.groupBy(
        *STATION_DAY, *alias_columns(hour=f"slot div {day.slots_per_hour}")
    ).agg(
        *alias_columns(
            slots=f"bit_count(bit_or(shiftleft(1L, slot % {day.slots_per_hour})))",
            mean="greatest(avg(total_flow), 0)",
            lowest="greatest(min(total_flow), 0)",
            highest="greatest(max(total_flow), 0)",
        )
    )


def _summarize_days(hourly_df: DataFrame, day: ServiceDay) -> DataFrame:
    baseline_window = over(["station", "weekday(service_date) >= 5", "hour"])
    with_baselines_df = hourly_df.repartition("station").selectExpr(
        "*",
        f"slots * 2 >= {day.slots_per_hour} AS is_covered",
        f"median(mean) {baseline_window} AS usual_mean",
        f"median(highest) {baseline_window} AS usual_highest",
    )
    return with_baselines_df.groupBy(*STATION_DAY).agg(
        *alias_columns(
            stuck_hours="count_if(is_covered AND lowest = highest AND highest > 0)",
            dead_hours=f"count_if(highest = 0 AND usual_mean * slots >= {BUSY_HOUR_THRESHOLD})",
            spike=f"max(ln((highest + {NOISE_THRESHOLD}) / (usual_highest + {NOISE_THRESHOLD})))",
            level=f"ln((sum(mean * slots) + {NOISE_THRESHOLD}) / (sum(usual_mean * slots) + {NOISE_THRESHOLD}))",
        )
    )
