"""Tables the jobs write: the versioned daily store and plain tables.

The daily store keeps one record per plate and day in data files that are never
changed. A manifest names the files of each version and appears in one step, by
a rename, so a reader sees a whole version however long it reads, and never
writes. One writer at a time adds versions.

A micro-batch writes only the elements it adds, as a small change set. Reading
merges the change sets into the days they touch and scans all other days as they
are. `compact` merges them for good: it rewrites the touched days, gathers the
change sets into one and leaves every version readable.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocam.operators.daily import union_daily, violation_elements
from velocam.operators.ranking import rank_by_chunk
from velocam.schemas import DAILY_CHANGES_SCHEMA, DAILY_SCHEMA
from velocam.session import create_file, file_text, list_paths

DAILY_COLUMNS = [f.name for f in DAILY_SCHEMA.fields]
CHANGE_COLUMNS = [f.name for f in DAILY_CHANGES_SCHEMA.fields]
# Change sets after which a live job compacts its store.
COMPACT_AFTER = 50


class StoreConflictError(RuntimeError):
    """Another writer added a version to the daily store at the same time."""


def rebalanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Before a partitioned write: AQE rebalancing by the partition columns
    coalesces small partitions and splits large ones, so each date gets a
    few right-sized files instead of one file per reduce task."""
    return df.hint("rebalance", *partition_by)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write `df` as the whole table at `path`, replacing what was there."""
    if partition_by:
        df = rebalanced(df, partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


@dataclass(frozen=True)
class ChangeSet:
    """Elements that the versions `first` to `last` added, on these `days`."""

    folder: str
    first: int
    last: int
    days: list[str]


@dataclass(frozen=True)
class Manifest:
    """The files of one version. `days` holds each day's folder, with all change
    sets up to version `merged` in it."""

    version: int
    merged: int
    days: dict[str, str]
    changes: list[ChangeSet]

    @staticmethod
    def parse(text: str) -> Manifest:
        found = json.loads(text)
        return Manifest(**found | {"changes": [ChangeSet(**c) for c in found["changes"]]})


class DailyStore:
    """One record per plate and day at `path`, in versions from 0 on."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # --- manifests ----------------------------------------------------------

    def _commits(self) -> list[tuple[int, int]]:
        """(commit, version) of every manifest, oldest first."""
        names = [p.rsplit("/", 1)[-1] for p in list_paths(self.spark, f"{self.path}/_versions")]
        return sorted(tuple(map(int, n.removesuffix(".json").split("-"))) for n in names if n.endswith(".json"))

    def _manifest(self, version: int | None = None) -> Manifest | None:
        commits = self._commits()
        if not commits:
            return None
        if version is None:
            commit = commits[-1]
        elif 0 <= version <= commits[-1][1]:
            commit = next(c for c in commits if c[1] >= version)
        else:
            raise ValueError(f"the daily store has no version {version}")
        return Manifest.parse(file_text(self.spark, self._manifest_path(*commit)))

    def _manifest_path(self, commit: int, version: int) -> str:
        return f"{self.path}/_versions/{commit:012d}-{version:012d}.json"

    def _commit(self, manifest: Manifest, before: list[tuple[int, int]]) -> None:
        """Make `manifest` the newest, unless commits other than `before` exist."""
        commit = before[-1][0] + 1 if before else 0
        made = self._commits() == before and create_file(self.spark, self._manifest_path(commit, manifest.version), json.dumps(asdict(manifest)))
        if not made:
            raise StoreConflictError(f"{self.path} has another writer")

    def exists(self) -> bool:
        return bool(self._commits())

    @property
    def version(self) -> int | None:
        """The newest version, or nothing for a store that was never written."""
        commits = self._commits()
        return commits[-1][1] if commits else None

    # --- reading ------------------------------------------------------------

    def read(self, version: int | None = None, dates: Iterable | None = None) -> DataFrame:
        """The newest version, or an earlier one; of some `dates` only, if given."""
        manifest = self._manifest(version)
        if manifest is None:
            return self.spark.createDataFrame([], DAILY_SCHEMA)
        return self._records(manifest, manifest.version if version is None else version, dates)

    def _records(self, manifest: Manifest, version: int, dates: Iterable | None = None) -> DataFrame:
        rows, changed = self._parts(manifest, version, dates)
        return (rows if changed is None else rows.unionByName(union_daily(changed))).select(*DAILY_COLUMNS)

    def _parts(self, manifest: Manifest, version: int, dates: Iterable | None = None) -> tuple[DataFrame, DataFrame | None]:
        """The records of days without change sets, and the rows that make up those
        of all other days, if there are any: stored records and what was added."""
        wanted = None if dates is None else {str(d) for d in dates}
        late = [c for c in manifest.changes if c.last > manifest.merged and c.first <= version]
        changed = {day for c in late for day in c.days if wanted is None or day in wanted}
        stored = {day: folder for day, folder in manifest.days.items() if wanted is None or day in wanted}
        rows = self._scan([folder for day, folder in stored.items() if day not in changed], DAILY_SCHEMA)
        if not changed:
            return rows, None
        added = self._scan([c.folder for c in late], DAILY_CHANGES_SCHEMA)
        added = added.where((F.col("version") > manifest.merged) & (F.col("version") <= version) & F.col("date").isin([dt.date.fromisoformat(d) for d in sorted(changed)]))
        touched = self._scan([folder for day, folder in stored.items() if day in changed], DAILY_SCHEMA)
        return rows, touched.unionByName(added.select("car_plate", "date", F.col("added").alias("violations")))

    def changes(self, after: int = 0) -> DataFrame:
        """What each version after `after` added to each plate and day, with the
        micro-batch that did. A store that was replaced since starts anew."""
        manifest = self._manifest()
        sets = [c.folder for c in manifest.changes if c.last > after] if manifest else []
        return self._scan(sets, DAILY_CHANGES_SCHEMA).where(F.col("version") > after)

    def _scan(self, folders: list[str], schema) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{f}" for f in folders])

    # --- writing ------------------------------------------------------------

    def _write_days(self, daily: DataFrame) -> dict[str, str]:
        """Write records to new folders, one for each day."""
        folder = f"days/{uuid.uuid4().hex}"
        rows = rebalanced(daily.select(*DAILY_COLUMNS, F.col("date").cast("string").alias("day")), ["day"])
        rows.write.partitionBy("day").parquet(f"{self.path}/{folder}")
        names = [p.rsplit("/", 1)[-1] for p in list_paths(self.spark, f"{self.path}/{folder}")]
        return {n.removeprefix("day="): f"{folder}/{n}" for n in names if n.startswith("day=")}

    def replace(self, daily: DataFrame) -> None:
        """Make `daily` the whole store, as its next version."""
        before = self._commits()
        version = before[-1][1] + 1 if before else 0
        self._commit(Manifest(version, version, self._write_days(daily), []), before)

    def reset(self) -> None:
        """Make an empty table the store's next version."""
        self.replace(self.spark.createDataFrame([], DAILY_SCHEMA))

    def restore(self, snapshot: DataFrame) -> None:
        """Replace the store with a snapshot, combining keys stored twice."""
        self.replace(union_daily(snapshot))

    def replace_dates(self, daily: DataFrame, covered: DataFrame) -> None:
        """Make `daily` the whole content of the `covered` dates (column
        `date`); a covered date without rows in `daily` is emptied."""
        self.compact()
        before, manifest = self._commits(), self._manifest() or Manifest(-1, -1, {}, [])
        emptied = {str(r.date) for r in covered.select("date").distinct().collect()}
        days = {day: folder for day, folder in manifest.days.items() if day not in emptied} | self._write_days(daily)
        self._commit(Manifest(manifest.version + 1, manifest.version + 1, days, []), before)

    def merge_batch(self, violations: DataFrame, batch_id: int | None = None) -> int:
        """Add the valid flat violations that the store lacks, and return on how
        many dates there were any; without any, nothing changes.

        Rows with the columns batch_id and query_name are micro-batches: in the
        order of these columns, each one that adds an element makes a version, and
        an element counts for the first that has it. Other rows are one
        micro-batch, `batch_id`. Only the days that the rows touch are read, and
        no day is rewritten."""
        several = {"batch_id", "query_name"} <= set(violations.columns)
        origin = F.struct(*("batch_id", "query_name") if several else (F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(None).cast("string").alias("query_name")))
        elements = violation_elements(violations.withColumn("origin", origin), "origin")
        dates = [r.date for r in elements.select("date").distinct().collect()]
        if not dates:
            return 0
        before, manifest = self._commits(), self._manifest() or Manifest(-1, -1, {}, [])
        key = ["car_plate", "date", "element"]
        # Single elements are enough here: no set of a busy plate is put together.
        rows, changed = self._parts(manifest, manifest.version, dates)
        stored = (rows if changed is None else rows.unionByName(changed)).select("car_plate", "date", F.explode("violations").alias("element"))
        lacking = elements.groupBy(*key).agg(F.min("origin").alias("origin")).join(stored, key, "left_anti")
        lacking = self._ranked(lacking) if several else lacking.withColumn("place", F.lit(1))
        sets = lacking.groupBy("place", "origin", "car_plate", "date").agg(F.sort_array(F.collect_list("element")).alias("added"))
        folder = f"changes/{uuid.uuid4().hex}"
        sets.select("*", "origin.*", (F.col("place") + manifest.version).alias("version")).select(*CHANGE_COLUMNS).write.parquet(f"{self.path}/{folder}")
        gains = self._scan([folder], DAILY_CHANGES_SCHEMA).groupBy("date").agg(F.max("version").alias("last")).collect()
        if gains:
            last = max(r["last"] for r in gains)
            change = ChangeSet(folder, manifest.version + 1, last, sorted(str(r.date) for r in gains))
            self._commit(replace(manifest, version=last, changes=[*manifest.changes, change]), before)
        return len(gains)

    def _ranked(self, lacking: DataFrame) -> DataFrame:
        """Add each row's `place`, its micro-batch's rank among those of all rows."""
        staged = f"{self.path}/staged/{uuid.uuid4().hex}"
        lacking.write.parquet(staged)
        lacking = self.spark.read.schema(lacking.schema).parquet(staged)
        ranks = rank_by_chunk(lacking.select("origin").distinct(), F.floor(F.col("origin.batch_id") / 1000), ["origin"], "place")
        return lacking.join(ranks, "origin")

    def compact(self, at_least: int = 1) -> bool:
        """Merge accumulated change sets, if there are `at_least` so many, into
        the days they touch. Changes no version; other days keep their files."""
        before, manifest = self._commits(), self._manifest()
        late = [c for c in manifest.changes if c.last > manifest.merged] if manifest else []
        if len(late) < max(1, at_least):
            return False
        touched = sorted({day for c in late for day in c.days})
        days = manifest.days | self._write_days(self._records(manifest, manifest.version, touched))
        folder = f"changes/{uuid.uuid4().hex}"
        self._scan([c.folder for c in manifest.changes], DAILY_CHANGES_SCHEMA).hint("rebalance").write.parquet(f"{self.path}/{folder}")
        change = ChangeSet(folder, manifest.changes[0].first, manifest.version, sorted({day for c in manifest.changes for day in c.days}))
        self._commit(Manifest(manifest.version, manifest.version, days, [change]), before)
        return True
