"""Micro-batch sinks: retries, per-batch-id side tables, the daily upsert.

Every sink is idempotent per micro-batch id, so a batch that Spark replays
after a failure or restart changes nothing it already wrote.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from velocam.operators.daily import quarantine_violation_rows, valid_violation_rows
from velocam.sources.store import COMPACT_AFTER, DailyStore, replace_table

log = logging.getLogger(__name__)

WRITE_ATTEMPTS = 3
RETRY_DELAY_SECONDS = 2.0


class RetryingBatchWriter:
    """Run `write(batch_df, batch_id)` up to `attempts` times, `delay_s`
    apart. Empty micro-batches write nothing. After the last failure the
    error is raised, so the micro-batch is not committed and is processed
    again when the query restarts."""

    def __init__(
        self,
        write: Callable[[DataFrame, int], None],
        attempts: int = WRITE_ATTEMPTS,
        delay_s: float = RETRY_DELAY_SECONDS,
        sleep: Callable[[float], None] = time.sleep,
    ):
        self.write = write
        self.attempts = attempts
        self.delay_s = delay_s
        self.sleep = sleep

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        for attempt in range(1, self.attempts + 1):
            try:
                self.write(batch_df, batch_id)
                return
            except Exception:
                log.warning("micro-batch %s: write attempt %s of %s failed", batch_id, attempt, self.attempts)
                if attempt == self.attempts:
                    raise
                self.sleep(self.delay_s)


def write_batch_partition(df: DataFrame, path: str, batch_id: int, column: str = "batch_id") -> None:
    """Write `df` as the partition <column>=<batch_id> of the table at `path`,
    replacing only that partition (a replayed batch rewrites its own rows)."""
    df.write.mode("overwrite").parquet(f"{path}/{column}={batch_id}")


class CarriedTables:
    """Tables under `path`/state that each micro-batch leaves for the next one. Two
    copies take turns: a micro-batch reads one and writes the other, so one that
    fails is repeated from the same state."""

    path: str

    def _kept(self, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Write a part of the state that `batch_id` leaves, and read it back."""
        path = f"{self.path}/state/{name}-{batch_id % 2}"
        replace_table(rows, path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def _left(self, batch: DataFrame, name: str, schema: str, batch_id: int) -> DataFrame:
        """A part of the state that the micro-batch before `batch_id` left."""
        if not batch_id:
            return batch.sparkSession.createDataFrame([], schema)
        return batch.sparkSession.read.schema(schema).parquet(f"{self.path}/state/{name}-{(batch_id - 1) % 2}")


def start_with_partitions(spark: SparkSession, writer: DataStreamWriter, partitions: int | None) -> StreamingQuery:
    """Start a stream writer with a given count of shuffle partitions; the stream
    copies the session settings when it starts."""
    if not partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


class DailyStoreSink:
    """Merge micro-batches of flat violations into the daily store.

    Invalid rows go to a quarantine table (per batch id) instead of failing
    the sink; what the store lacks of the valid ones is added to it, and its
    change sets are merged now and then.
    """

    def __init__(self, store: DailyStore, quarantine_path: str | None = None):
        self.store = store
        self.quarantine_path = quarantine_path

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.quarantine_path:
            bad = quarantine_violation_rows(batch_df)
            write_batch_partition(bad, self.quarantine_path, batch_id, column="micro_batch")
        self.store.merge_batch(valid_violation_rows(batch_df), batch_id)
        self.store.compact(COMPACT_AFTER)
