"""Cluster bank-days into peer groups with similar volume and failure rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railwatch.functions.outcomes import failure_rate, total_outcome_count
from railwatch.operators.history import bank_days, deduplicate_windows
from railwatch.sources.folders import materialize

# Standardised 2D points have a mean squared distance of 2 from the global centroid. A clustering is
# accepted when the mean squared distance to the cluster centroids is at most a quarter of that.
_TIGHT_CLUSTER_DISTANCE = 0.5


def cluster_bank_days(
    metrics: DataFrame, num_clusters: int = 4, max_attempts: int = 5, seed: int = 42
) -> DataFrame:
    """Assign each bank-day a ``cluster_no`` using k-means on standardised log volume and failure rate.

    k-means can converge to a poor local optimum, so it runs with up to ``max_attempts`` seeds, stopping
    early once the clusters are compact enough. The model with the lowest training cost is used.
    """
    daily_stats = bank_days(deduplicate_windows(metrics)).select(
        "bank_code",
        "window_date",
        (total_outcome_count() / F.col("rated_windows")).alias("mean_volume"),
        failure_rate().alias("failure_rate"),
    )
    daily_stats = materialize(
        daily_stats.orderBy("window_date", "bank_code"), "bank-days"
    )
    row_count, distinct_count = daily_stats.agg(
        F.count("*"), F.count_distinct("mean_volume", "failure_rate")
    ).first()
    # MLlib's k-means requires at least two distinct points.
    if distinct_count < 2:
        return daily_stats.withColumn("cluster_no", F.lit(0))

    assembler = VectorAssembler(
        inputCols=["log_volume", "failure_rate"], outputCol="raw"
    )
    assembled = assembler.transform(
        daily_stats.withColumn("log_volume", F.log("mean_volume"))
    )
    scaled = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        .fit(assembled)
        .transform(assembled)
    )
    k_means = KMeans(
        k=num_clusters,
        predictionCol="cluster_no",
        initSteps=num_clusters,
        maxIter=100,
        tol=1e-3,
    )
    models = []
    for attempt in range(max_attempts):
        models.append(k_means.setSeed(seed + attempt).fit(scaled))
        summary = models[-1].summary
        num_nonempty = sum(size > 0 for size in summary.clusterSizes)
        if (
            num_nonempty >= min(num_clusters, distinct_count)
            and summary.trainingCost <= _TIGHT_CLUSTER_DISTANCE * row_count
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*daily_stats.columns, "cluster_no")
