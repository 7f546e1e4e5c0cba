"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from martshift.functions.clock import local_date
from martshift.operators.joins import aggregate_by_key
from martshift.plans.feed import FeedWarehouse
from martshift.plans.models.customers import recency_frequency
from martshift.sources.workspace import make_temp_path, materialize

NUM_CLUSTERS = 5

_RFM_COLUMNS = ("recency_days", "order_count", "lifetime_spend_eur")
_MAX_ITERATIONS = 60
_TOLERANCE = 2e-3


def value_clusters(
    warehouse: FeedWarehouse, num_clusters: int = NUM_CLUSTERS, seed: int = 7
) -> DataFrame:
    """Cluster active customers with at least one order, using k-means on log-transformed, standardised RFM features.

    Cluster ids are assigned in ascending order of centroid spend.
    """
    recency = datediff(
        local_date(warehouse.events.cutoff.literal),
        F.col("last_placed_at").cast("date"),
    )
    buyers = recency_frequency(warehouse).where("order_count > 0")
    buyers = buyers.select(
        "customer_id", recency, "order_count", "total_spend_eur"
    ).toDF("customer_id", *_RFM_COLUMNS)
    buyers = materialize(buyers, make_temp_path(warehouse.spark, "buyers"))
    if buyers.isEmpty():
        return buyers.withColumn("cluster_id", lit(0))

    features_df = buyers.withColumn("features", _standardise_features(buyers))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    ).fit(features_df)
    centroid_spend = [center[-1] for center in model.clusterCenters()]
    labels_by_spend = sorted(range(len(centroid_spend)), key=centroid_spend.__getitem__)
    rank = lit([labels_by_spend.index(label) for label in range(len(centroid_spend))])
    return model.transform(features_df).select(
        *buyers.columns, rank[F.col("prediction")].alias("cluster_id")
    )


def _standardise_features(buyers: DataFrame) -> Column:
    """Build a vector of log-transformed RFM features with zero mean and unit variance. Constant features become 0."""
    logs = {name: log1p(greatest(name, lit(0))) for name in _RFM_COLUMNS}
    stats = {
        name: struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
        for name, col in logs.items()
    }
    z_scores = [
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(
            logs.values(), aggregate_by_key(buyers, [], stats).first()
        )
    ]
    return array_to_vector(array(*z_scores))
