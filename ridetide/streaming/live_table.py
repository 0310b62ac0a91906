"""Incremental aggregation of a stream into a stored table, with exactly-once semantics.

Trip files arrive months after their rides, so no watermark could ever finalise an hour, and a state
store would have to retain a second copy of the whole table indefinitely. The stored table serves as
the state instead: each micro-batch is aggregated and appended under its batch id.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ridetide.sources.stored_table import MergeFunction, StoredTable, unchanged


@dataclass(frozen=True)
class LiveTable:
    """A stored ``table`` updated by calling ``apply_batch`` on each micro-batch of ``stream``.

    ``present`` transforms the stored rows on read.
    """

    table: StoredTable
    stream: DataFrame
    apply_batch: Callable[[DataFrame, int], object]
    present: Callable[[DataFrame], DataFrame] = unchanged

    @classmethod
    def folding(
        cls,
        stream: DataFrame,
        folder: str,
        partition_expr: Column,
        summarise: Callable[[DataFrame], DataFrame],
        resolve: MergeFunction,
        present: Callable[[DataFrame], DataFrame] = unchanged,
    ) -> "LiveTable":
        """Build a table that stores ``summarise(batch)`` and merges by key with ``resolve``."""
        schema = summarise(stream).schema
        table = StoredTable(
            stream.sparkSession, folder, schema, partition_expr, resolve
        )
        return cls(
            table,
            stream,
            lambda df, batch_id: table.append(summarise(df), batch_id),
            present,
        )

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self.present(self.table.read())

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start and return a streaming query that updates the table until stopped."""
        return self._writer().trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the table."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def _writer(self) -> DataStreamWriter:
        writer = self.stream.writeStream.foreachBatch(self.apply_batch)
        return writer.option("checkpointLocation", f"{self.table.folder}/checkpoint")
