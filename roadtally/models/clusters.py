"""Cluster sites into factor groups by their weekday traffic profile, independent of volume."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from roadtally.columns import SITE_COLUMNS
from roadtally.functions.expressions import alias_columns
from roadtally.reports.time_of_day import get_hourly_spans, complete_days_by_hour
from roadtally.sources.folders import materialize
from roadtally.study import STANDARD_DAY, ServiceDay

NUM_CLUSTERS = 4


def daily_profiles(
    records: DataFrame, service_day: ServiceDay = STANDARD_DAY
) -> DataFrame:
    """Compute each site's ``profile``: the share of flow in each clock hour, over complete days."""
    hourly_flows_sql = ", ".join(
        f"sum({hour.count})" for hour in get_hourly_spans(service_day)
    )
    total_sql = " + ".join(period.count for period in service_day.periods)
    by_site = complete_days_by_hour(records, service_day).groupBy(*SITE_COLUMNS)
    return (
        by_site.agg(
            *alias_columns(
                flows=f"array({hourly_flows_sql})", total=f"sum({total_sql})"
            )
        )
        .filter("total > 0")
        .selectExpr(*SITE_COLUMNS, "transform(flows, flow -> flow / total) AS profile")
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Return each site's k-means ``cluster_id`` and Euclidean ``distance`` to the cluster centroid."""
    profiles = materialize(profiles)
    first_row = profiles.select("profile").first()
    if first_row is None:
        return profiles.selectExpr(
            *SITE_COLUMNS, "int(NULL) AS cluster_id", "double(NULL) AS distance"
        )
    # The default block solver fails when there are fewer distinct profiles than clusters.
    kmeans = KMeans(
        solver="row",
        predictionCol="cluster_id",
        k=n_clusters,
        initSteps=n_clusters,
        maxIter=100,
        tol=1e-6,
        seed=seed,
    )
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    assignments = kmeans.fit(vectors).transform(vectors)
    centroid_sql = ", ".join(
        f"avg(profile[{hour}])" for hour in range(len(first_row.profile))
    )
    centroids = assignments.groupBy("cluster_id").agg(
        *alias_columns(mean=f"array({centroid_sql})")
    )
    squared_diffs = "zip_with(profile, mean, (own, usual) -> pow(own - usual, 2))"
    return assignments.join(broadcast(centroids), "cluster_id").selectExpr(
        *SITE_COLUMNS,
        "cluster_id",
        f"sqrt(reduce({squared_diffs}, 0D, (sum, x) -> sum + x)) AS distance",
    )
