"""K-means clustering of players into types."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from platewise.cluster import checkpoint_reliably
from platewise.functions.literals import recode
from platewise.operators.grouping import ROWS_PER_SLICE


def with_clusters(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    num_clusters: int,
    seed: int,
) -> DataFrame:
    """Add ``cluster_id`` from k-means over the standardised columns. IDs follow the sort order of the centroids."""
    df = checkpoint_reliably(df)
    stat_exprs = (
        f"struct(avg({c}) AS mean, if(min({c}) < max({c}), stddev_pop({c}), 0) AS spread)"
        for c in columns
    )
    row_count, *column_stats = df.selectExpr("count(*)", *stat_exprs).first()
    if not row_count:
        return df.withColumn("cluster_id", lit(0))
    standardised = [
        (col(column) - stats.mean) / stats.spread if stats.spread else lit(0.0)
        for column, stats in zip(columns, column_stats)
    ]
    features_df = df.withColumn("features", array_to_vector(array(*standardised)))

    # Initial centroids are sampled by row position, so partition and sort deterministically for reproducible results.
    sorted_df = features_df.repartition(
        ceil(row_count / ROWS_PER_SLICE), *key
    ).sortWithinPartitions(*key)
    model = KMeans(k=num_clusters, seed=seed, initSteps=5, maxIter=300, tol=1e-3).fit(
        sorted_df
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ids = {
        prediction: sorted(centroids).index(centroid)
        for prediction, centroid in enumerate(centroids)
    }
    return model.transform(features_df).selectExpr(
        *df.columns, f"{recode('prediction', cluster_ids)} AS cluster_id"
    )
