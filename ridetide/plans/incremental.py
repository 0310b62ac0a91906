"""Incrementally loaded tables. A batch can safely be interrupted or replayed at any time."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.operators.analyses import yearly_totals
from ridetide.operators.reshape import latest_runs
from ridetide.operators.trips import add_counts, count_rides_by_file_hour
from ridetide.runtime import cached, lookup_join, stage
from ridetide.schemas import (
    BIGINT,
    HOURLY_MASTER,
    SYSTEM_HOUR,
    TIME,
    conform_to_schema,
    build_schema,
)
from ridetide.sources.stored_table import (
    StoredTable,
    partition_by_month,
    partition_by_quarter,
)

# Rows with only ``file_id`` set form the ledger of merged files, stored in a dedicated partition.
MERGED_COUNTS = build_schema(
    system_id=BIGINT,
    hour=TIME,
    file_id=BIGINT,
    casual_count=BIGINT,
    registered_count=BIGINT,
    files=BIGINT,
)
_LEDGER_PARTITION = 0


class HourlyCountStore:
    """Incremental store of hourly rider counts that merges each delivered file exactly once."""

    def __init__(self, spark: SparkSession, folder: str):
        partition = F.coalesce(partition_by_quarter("hour"), F.lit(_LEDGER_PARTITION))
        merge_fn = partial(add_counts, (*SYSTEM_HOUR, "file_id"))
        self.table = StoredTable(
            spark, f"{folder}/counts", MERGED_COUNTS, partition, merge_fn
        )

    def read(self) -> DataFrame:
        """Return the current counts and the number of ``files`` that contributed to each hour."""
        return self.table.read().filter(F.isnull("file_id")).drop("file_id")

    def merged_files(self) -> DataFrame:
        """Return the ``file_id`` of every file that has already been merged."""
        return self.table.read([str(_LEDGER_PARTITION)]).select("file_id")

    def merge(self, files: DataFrame, trips: DataFrame) -> int:
        """Merge trips from the listed files not yet processed and return the number of new files.

        Trips from other files are neither parsed nor counted. The ledger entries and their counts
        are committed atomically in one batch.
        """
        file_id = F.col("file_id")
        unmerged = (
            files.select(file_id)
            .distinct()
            .join(self.merged_files(), "file_id", "left_anti")
        )
        new_files = stage(unmerged, "new-files")
        count, min_id, max_id = new_files.agg(
            F.count("*"), F.min(file_id), F.max(file_id)
        ).first()
        if not count:
            return 0
        # The range filter is pushed down to the scan, which skips row groups of older deliveries.
        in_range = trips.filter(file_id.between(min_id, max_id))
        file_hour_counts = count_rides_by_file_hour(
            lookup_join(in_range, new_files, ["file_id"], count)
        )
        counts = file_hour_counts.drop("file_id", "other_count").withColumn(
            "files", F.lit(1)
        )
        batch = add_counts(SYSTEM_HOUR, counts).unionByName(
            new_files, allowMissingColumns=True
        )
        self.table.append(batch)
        return count


class HourlyStore:
    """Multi-year hourly table with one row per system and hour, partitioned by month."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(
            spark, folder, HOURLY_MASTER, partition_by_month("hour"), latest_runs
        )

    def read(self, year: int | None = None) -> DataFrame:
        """Read the whole table, or only the partitions of ``year`` if given."""
        return self.table.read(None if year is None else _month_partitions(year))

    def totals(self) -> DataFrame:
        """Return control totals per system and year, for reconciling a load."""
        return yearly_totals(self.read())

    def upsert(self, hourly: DataFrame) -> None:
        """Insert new hours, and replace an existing row in full if the batch has a later run.

        Only the batch's systems and months are looked up, and only inserts and updates are
        written. The initial load skips the lookup and needs a single shuffle.
        """
        latest = latest_runs(conform_to_schema(hourly, HOURLY_MASTER, "the batch"))
        if not self.table.last_commit().layers:
            self.table.append(latest, rebalance=False)
            return
        with cached(latest) as incoming:
            run_ts = F.col("run_generated_at")
            existing = self.table.read_for(incoming).select(
                *SYSTEM_HOUR, run_ts.alias("stored_run")
            )
            joined = incoming.join(existing.hint("merge"), list(SYSTEM_HOUR), "left")
            self.table.append(
                joined.filter(F.isnull("stored_run") | (run_ts > F.col("stored_run")))
            )

    def replace_year(self, year: int, master: DataFrame) -> None:
        """Overwrite a year's partitions with that year's rows from ``master``.

        No other year is read or rewritten. The rows are not shuffled, and each task writes at
        most twelve files.
        """
        conformed = conform_to_schema(master, HOURLY_MASTER, "the batch")
        self.table.replace(_month_partitions(year), conformed, rebalance=False)


def _month_partitions(year: int) -> list[str]:
    return [str(year * 100 + month) for month in range(1, 13)]
