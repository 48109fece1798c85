"""Nearest-neighbor search and clustering of municipalities on `timeseries.profiles` output."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from casetrack.functions.arrays import array_sum
from casetrack.operators.joins import join_lookup
from casetrack.operators.nearest import DISTANCE, OTHER, POINT, VECTOR, PointIndex
from casetrack.operators.ranking import top_rows_per_group
from casetrack.schema import CASES, CODE, RANK
from casetrack.session import run_concurrently
from casetrack.sources.scratch import materialize
from casetrack.timeseries.profiles import PROFILE

PEER, GROUP = "semelhante", "grupo"

# About one k-means run in a few dozen converges to a poor local optimum; keep the best of several.
K_MEANS_RESTARTS = 4


def find_nearest_neighbors(
    profiles: DataFrame, k: int = 5, search_radius: float = 0.5
) -> DataFrame:
    """Return each municipality's `k` nearest neighbors by profile. See `PointIndex.nearest`.

    Any number of municipalities may share a profile, so profiles are deduplicated before the
    search. Each keeps up to `k + 1` municipality codes, enough to fill any neighbor list.
    """
    profiles = materialize(profiles.select(CODE, col(PROFILE).alias(VECTOR)))
    distinct_df = materialize(
        top_rows_per_group(profiles, [VECTOR], [asc(CODE)], k + 1)
        .groupBy(VECTOR)
        .agg(F.min(CODE).alias(POINT), collect_list(CODE).alias("codes"))
    )
    representatives_df = distinct_df.select(
        col(POINT).alias(OTHER), explode("codes").alias(PEER)
    )
    candidates_df = (
        PointIndex(distinct_df)
        .nearest(k + 1, search_radius)
        .join(representatives_df, OTHER)
        .groupBy(POINT)
        .agg(sort_array(collect_list(struct(DISTANCE, PEER))).alias("shortlist"))
        .join(distinct_df, POINT)
        .select(VECTOR, F.slice("shortlist", 1, k + 1).alias("shortlist"))
    )
    neighbors = F.slice(
        F.filter("shortlist", lambda peer: peer[PEER] != col(CODE)), 1, k
    )
    return (
        join_lookup(profiles, materialize(candidates_df), [VECTOR], "inner")
        .select(CODE, posexplode(neighbors).alias("index", "peer"))
        .select(
            CODE, (col("index") + 1).alias(RANK), f"peer.{PEER}", f"peer.{DISTANCE}"
        )
    )


def cluster_seasonal_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each municipality's k-means cluster and its distance to the cluster centroid."""
    profiles = materialize(profiles).withColumn(
        "features", array_to_vector(col(PROFILE))
    )
    num_clusters = min(num_clusters, profiles.select(PROFILE).distinct().count())
    if num_clusters < 2:
        clustered_df = profiles.withColumn(GROUP, lit(0))
    else:
        clustered_df = _fit_best_k_means(profiles, num_clusters).transform(profiles)
    centroids_df = clustered_df.groupBy(GROUP).agg(
        array(*[avg(col(PROFILE)[month]) for month in range(12)]).alias("mean")
    )
    distance = sqrt(
        array_sum(zip_with(PROFILE, "mean", lambda value, mean: (value - mean) ** 2))
    )
    # Safe to broadcast: one row per cluster.
    joined_df = clustered_df.join(broadcast(centroids_df), GROUP)
    return joined_df.select(CODE, CASES, GROUP, distance.alias(DISTANCE))


def _fit_best_k_means(profiles: DataFrame, num_clusters: int) -> KMeansModel:
    # Each initialization step finds a new center, even when there are very few profiles.
    k_means = partial(
        KMeans,
        k=num_clusters,
        initSteps=num_clusters - 1,
        predictionCol=GROUP,
        tol=0.002,
    )
    fit_tasks = [
        partial(k_means(seed=seed).fit, profiles) for seed in range(K_MEANS_RESTARTS)
    ]
    models = run_concurrently(profiles.sparkSession, fit_tasks)
    return min(models, key=lambda model: model.summary.trainingCost)
