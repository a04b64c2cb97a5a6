"""Quarantine malformed messages alongside the window metrics, and redrive the recoverable ones.

A redrive first writes the recovered payments under a load name, then merges that load into the metrics table, which
applies each load only once. A message counts as recovered only when its load is committed to the metrics. A single
rename therefore moves it from the quarantine into its window, and it is always in exactly one of the two.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType

from railwatch import schemas
from railwatch.defaults import WINDOW
from railwatch.functions.outcomes import payment_totals, sum_columns
from railwatch.functions.timestamps import day_of
from railwatch.operators.messages import recover_with_append_time, parse_payments
from railwatch.operators.metrics import with_window
from railwatch.sources.folders import working_folder, write_once
from railwatch.sources.tables import FolderTable, validate_load_name, create_empty_df
from railwatch.sources.versioned import VersionedTable

RECOVERABLE_METRICS = schemas.extended(
    schemas.METRICS, recovered_count=schemas.COUNT, window_date=DateType()
)
MARKED_MESSAGES = schemas.extended(
    schemas.QUARANTINED_MESSAGES, recovered=BooleanType()
)

_POSITION_COLUMNS = ["topic_partition", "log_offset"]
_WINDOW_KEYS = ["bank_code", "window_start", "window_end", "window_date"]
_METRIC_COLUMNS = ("total_amount", "success_count", "failed_count", "recovered_count")


@dataclass(frozen=True)
class Quarantine:
    """Tables under ``path`` in which every message is either aggregated into a window of ``size`` or quarantined."""

    path: str
    size: timedelta = WINDOW

    @property
    def metrics(self) -> VersionedTable:
        """Window metrics for all parsed and recovered payments. Updates rewrite only the affected date partitions."""
        return VersionedTable(
            f"{self.path}/metrics", RECOVERABLE_METRICS, partition="window_date"
        )

    @property
    def _messages(self) -> FolderTable:
        return FolderTable(f"{self.path}/messages", schemas.QUARANTINED_MESSAGES)

    @property
    def _recoveries(self) -> FolderTable:
        return FolderTable(f"{self.path}/recoveries", schemas.LOGGED_PAYMENT)

    def take_in(self, messages: DataFrame, load: str | None = None) -> None:
        """Parse ``messages`` once, aggregate the well-formed ones into windows and quarantine the rest unchanged.

        Retrying a ``load`` completes it if it was interrupted and is otherwise a no-op.
        """
        spark = messages.sparkSession
        load = validate_load_name(load)
        is_malformed = F.col("reason").isNotNull()
        if self.metrics.holds(spark, load):
            return
        quarantine_cols = (
            F.when(is_malformed, F.col(name)).alias(name)
            for name in schemas.QUARANTINED_MESSAGES.names
        )
        projected_df = parse_payments(messages).select(
            *quarantine_cols, "bank_code", "amount", "status", "event_time"
        )
        staged = write_once(projected_df, working_folder(spark, "parsed-messages"))
        try:
            parsed_df = spark.read.schema(projected_df.schema).parquet(staged.path)
            self._messages.append(parsed_df.filter(is_malformed), load)
            self._count(parsed_df, load, recovered=False)
        finally:
            staged.remove()

    def redrive(self, spark: SparkSession) -> None:
        """Recover quarantined messages that lack only a valid event time, windowing them by log append time.

        Does not read the topic. Any interrupted redrive is completed first, so no message is recovered twice.
        """
        self._count_recoveries(spark)
        recoverable_df = recover_with_append_time(self.held(spark))
        if not recoverable_df.isEmpty():
            self._recoveries.append(recoverable_df)
            self._count_recoveries(spark)

    def recovered(self, spark: SparkSession) -> DataFrame:
        """Return the payments that redrives have merged into the metrics, with their topic partitions and offsets."""
        committed_loads = (
            load
            for load in self._recoveries.loads(spark)
            if self.metrics.holds(spark, load)
        )
        payment_dfs = (
            self._recoveries.read_load(spark, load) for load in committed_loads
        )
        return reduce(
            DataFrame.union, payment_dfs, create_empty_df(spark, schemas.LOGGED_PAYMENT)
        )

    def marked(self, spark: SparkSession) -> DataFrame:
        """Return every message ever quarantined, with its ``reason`` and a ``recovered`` flag."""
        flags_df = (
            self.recovered(spark)
            .select(*_POSITION_COLUMNS, F.lit(True).alias("recovered"))
            .distinct()
        )
        joined_df = self._messages.read(spark).join(flags_df, _POSITION_COLUMNS, "left")
        return joined_df.fillna({"recovered": False}).select(MARKED_MESSAGES.names)

    def held(self, spark: SparkSession) -> DataFrame:
        """Return the quarantined messages that have not been recovered."""
        return self.marked(spark).filter(~F.col("recovered")).drop("recovered")

    def _count_recoveries(self, spark: SparkSession) -> None:
        for load in self._recoveries.loads(spark):
            if not self.metrics.holds(spark, load):
                self._count(
                    self._recoveries.read_load(spark, load), load, recovered=True
                )

    def _count(self, payments: DataFrame, load: str, recovered: bool) -> None:
        by_window = (
            with_window(payments, self.size)
            .withColumn("window_date", day_of("window_start"))
            .groupBy(_WINDOW_KEYS)
        )
        totals_df = by_window.agg(
            *payment_totals(), F.count_if(F.lit(recovered)).alias("recovered_count")
        )
        self.metrics.merge(
            totals_df,
            lambda old, new: old.unionByName(new)
            .groupBy(_WINDOW_KEYS)
            .agg(*sum_columns(*_METRIC_COLUMNS)),
            load,
        )
