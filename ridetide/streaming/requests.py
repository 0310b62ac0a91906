"""Streaming inference on incoming feature rows."""

from pyspark.sql import DataFrame

from ridetide.models.baseline import BASELINE_PREDICTION, Baseline
from ridetide.runtime import cached
from ridetide.sources.stored_table import StoredTable, partition_by_quarter
from ridetide.streaming.live_table import LiveTable


def live_request_scores(requests: DataFrame, model_path: str, folder: str) -> LiveTable:
    """Build a live table of the saved baseline's predictions, deduplicated by request id.

    Retries are dropped however late they arrive. A retry carries the original request's timestamp,
    so the lookup only has to read nearby ids in that quarter's partition.
    """
    spark = requests.sparkSession
    scored_df = Baseline.load(spark, model_path).predict(requests)
    predictions = scored_df.select(
        "request_id", "system_id", "requested_at", BASELINE_PREDICTION
    )
    table = StoredTable(
        spark, folder, predictions.schema, partition_by_quarter("requested_at")
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.dropDuplicates(["request_id"])) as deduped:
            table.append(
                deduped.join(table.read_for(deduped), "request_id", "left_anti"),
                batch_id,
            )

    return LiveTable(table, predictions, apply_batch)
