"""Cluster contributors by the volume, breadth and duration of their editing."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, lit, log1p

from revloom.functions.instants import DAY, period_index
from revloom.operators.filters import filter_attributed
from revloom.operators.sessions import aggregate_edit_stats
from revloom.skew.joins import HotKeys
from revloom.sources.scratch import snapshot

FEATURE_COLUMNS = ("n_revisions", "n_articles", "n_days", "span_days")


def cluster_contributors(
    revisions: DataFrame, n_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return each contributor's ``FEATURE_COLUMNS`` and k-means ``cluster``, fit in log space."""
    contributors = snapshot(
        HotKeys(revisions, ["contributor"]).apply(revisions, _build_features), "traits"
    ).rows
    # Most contributors share feature values, so fit on distinct points weighted by count.
    points = snapshot(contributors.groupBy(*FEATURE_COLUMNS).count(), "points")
    if not points.n_rows:
        return contributors.withColumn("cluster", lit(0))
    feature_vector = array_to_vector(array(*(log1p(name) for name in FEATURE_COLUMNS)))
    k_means = KMeans(
        k=n_clusters,
        seed=seed,
        weightCol="count",
        predictionCol="cluster",
        maxIter=100,
        tol=0.01,
    )
    model = k_means.fit(points.rows.withColumn("features", feature_vector))
    return model.transform(contributors.withColumn("features", feature_vector)).drop(
        "features"
    )


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and its centroid in log space."""
    means = [avg(log1p(name)).alias(f"mean_log_{name}") for name in FEATURE_COLUMNS]
    return clustered.groupBy("cluster").agg(count("*").alias("n_contributors"), *means)


def _build_features(revisions: DataFrame) -> DataFrame:
    with_day = filter_attributed(revisions).withColumn("day", period_index("ts", DAY))
    count_cols = {"n_revisions": "rid", "n_articles": "aid", "n_days": "day"}
    span = (period_index("last_ts", DAY) - period_index("first_ts", DAY)).alias(
        "span_days"
    )
    contributor_stats = aggregate_edit_stats(with_day, ["contributor"], **count_cols)
    return contributor_stats.select("contributor", *count_cols, span)
