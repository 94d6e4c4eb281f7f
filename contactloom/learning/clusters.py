"""Cluster agents by working style to support coaching."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    struct,
)

from contactloom.operators.legs import select_timed_legs
from contactloom.plans.quantiles import exact_quantiles
from contactloom.plans.staging import stage_and_measure

FEATURE_COLUMNS = ("median_handle", "held_share")


def k_means(features_df: DataFrame, **kmeans_params: object) -> DataFrame:
    """Fit k-means on the ``features`` column and add each row's cluster assignment."""
    # The block solver fails when there are fewer distinct points than clusters.
    return (
        KMeans(seed=0, solver="row", tol=0.01, **kmeans_params)
        .fit(features_df)
        .transform(features_df)
    )


def cluster_working_styles(
    segments_df: DataFrame, num_clusters: int = 4, min_legs: int = 20
) -> DataFrame:
    """Cluster agents with at least ``min_legs`` legs by standardised median handle time and hold rate."""
    quantiles_df = exact_quantiles(
        select_timed_legs(segments_df, "agent_bp_number"),
        ["agent_bp_number"],
        "handle",
        {"median_handle": 0.5},
        range_width=600,
        held=count_if(col("held_time_second") > 0),
    )
    stats_df = quantiles_df.selectExpr(
        "agent_bp_number",
        "values AS legs",
        "median_handle",
        "held / values AS held_share",
    )
    agents_df, metrics = stage_and_measure(
        stats_df.filter(col("legs") >= min_legs),
        "agent-measures",
        agents=count("*"),
        means=struct(*map(avg, FEATURE_COLUMNS)),
        deviations=struct(*map(stddev_pop, FEATURE_COLUMNS)),
    )
    if not metrics["agents"]:
        return agents_df.withColumn("cluster_no", lit(0))

    scaling_params = zip(FEATURE_COLUMNS, metrics["means"], metrics["deviations"])
    scaled_features = array(
        *((col(name) - mean) / (stddev or 1.0) for name, mean, stddev in scaling_params)
    )
    features_df = agents_df.withColumn("features", array_to_vector(scaled_features))
    return k_means(features_df, k=num_clusters, predictionCol="cluster_no").drop(
        "features"
    )
