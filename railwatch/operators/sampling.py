"""Deterministic stratified sampling for audits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railwatch.functions.outcomes import has_outcome
from railwatch.operators.joins import filter_listed_banks


def audit_sample(
    payments: DataFrame, banks: DataFrame, sample_size: int = 20, seed: int = 42
) -> DataFrame:
    """Sample up to ``sample_size`` distinct payment IDs per listed bank and outcome (success or failure).

    The IDs with the smallest seeded hashes are selected, so every ID has the same probability regardless
    of duplicates, and the sample is independent of row order. Each task emits only its local top-k.
    """
    stratum_keys = ["bank_code", "status"]
    eligible = filter_listed_banks(
        payments.filter(F.col("payment_id").isNotNull() & has_outcome()), banks
    )
    ids = eligible.select(*stratum_keys, "payment_id").distinct()
    population_sizes = ids.groupBy(stratum_keys).agg(F.count("*").alias("population"))
    sample_window = Window.partitionBy(*stratum_keys).orderBy("ticket", "payment_id")
    sampled = (
        ids.withColumn(
            "ticket", F.xxhash64(F.lit(seed).cast("long"), *stratum_keys, "payment_id")
        )
        .withColumn("draw", F.row_number().over(sample_window))
        .filter(F.col("draw") <= sample_size)
    )
    return sampled.join(population_sizes, stratum_keys).select(
        *stratum_keys, "payment_id", "population"
    )
