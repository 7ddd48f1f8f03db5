"""Clustering of series by their annual seasonal profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, broadcast, col, lit, when

from panelcast.panel import SALES, Panel
from panelcast.sources.scratch import checkpoint

PROFILE_COLUMNS = [f"profile_{month}" for month in range(1, 13)]


def seasonal_profiles(observations: DataFrame, panel: Panel = SALES) -> DataFrame:
    """Return monthly label means, centred on their average, for each series observed in all twelve months."""
    monthly_df = observations.groupBy(
        *panel.keys, F.month(panel.time).alias("month")
    ).agg(avg("label").alias("mean"))
    pivoted_df = monthly_df.groupBy(*panel.keys).agg(
        *[
            F.max(when(col("month") == month, col("mean"))).alias(name)
            for month, name in enumerate(PROFILE_COLUMNS, 1)
        ]
    )
    mean = sum(map(col, PROFILE_COLUMNS)) / len(PROFILE_COLUMNS)
    return pivoted_df.dropna(subset=PROFILE_COLUMNS).withColumns(
        {name: col(name) - mean for name in PROFILE_COLUMNS}
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, n_init: int = 3, seed: int = 0
) -> DataFrame:
    """Add each profile's `cluster` and its squared `distance` from the cluster centroid.

    Uses the best of `n_init` k-means runs. Returns fewer clusters only if there are fewer distinct profiles.
    """
    profiles = checkpoint(profiles)
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*PROFILE_COLUMNS))
    )
    distinct_profiles = (
        profiles.select(array(*PROFILE_COLUMNS)).distinct().take(n_clusters + 1)
    )
    if len(distinct_profiles) <= n_clusters:
        lookup = lit(sorted(profile for (profile,) in distinct_profiles)).cast(
            "array<array<double>>"
        )
        assigned_df = profiles.withColumn(
            "cluster", (array_position(lookup, array(*PROFILE_COLUMNS)) - 1).cast("int")
        )
    else:
        models = [
            KMeans(
                k=n_clusters,
                predictionCol="cluster",
                maxIter=200,
                tol=1e-6,
                seed=seed + run,
            ).fit(features_df)
            for run in range(n_init)
        ]
        assigned_df = (
            min(models, key=lambda model: model.summary.trainingCost)
            .transform(features_df)
            .drop("features")
        )

    centroids_df = assigned_df.groupBy("cluster").agg(
        *[avg(name).alias(f"mean_{name}") for name in PROFILE_COLUMNS]
    )
    distance = sum((col(name) - col(f"mean_{name}")) ** 2 for name in PROFILE_COLUMNS)
    return assigned_df.join(broadcast(centroids_df), "cluster").select(
        *profiles.columns, "cluster", distance.alias("distance")
    )
