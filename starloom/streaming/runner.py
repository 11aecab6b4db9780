"""Run streaming jobs against the warehouse with exactly-once micro-batch semantics."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.session import materialize, scratch_scope
from starloom.storage.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that applies each micro-batch to the warehouse.

    The batch ID is committed atomically with the batch's changes. If the job stops after that
    commit but before Spark's checkpoint commit, the replayed batch is detected and skipped. Work
    too expensive for every batch belongs in `refresh`, which runs once per processing-time trigger
    or at the end of `catch_up`.
    """

    name: str
    rows: DataFrame
    apply_batch: Callable[[Transaction, DataFrame, int], None]
    output_mode: str = "append"
    refresh: Callable[[Transaction], None] | None = None

    def start(
        self, warehouse: Warehouse, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query.

        With a `trigger_interval` (such as '1 minute') the query keeps running; otherwise it stops
        once the available data is processed. The checkpoint is stored in the warehouse. Before the
        first commit, and after a reset, the job has none and reads its source from the beginning.
        """
        marker_name = f"stream/{self.name}"
        initial_progress = {
            "checkpoint": f"_streams/{self.name}-{uuid.uuid4().hex}",
            "batch_id": -1,
        }
        progress = warehouse.mark(marker_name) or initial_progress

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(warehouse.spark), warehouse.transaction() as tx:
                # Evaluate the batch once, even if it is skipped, as stateful operators require.
                # Reading it back in the warehouse's session enables AQE and provides size statistics.
                materialized_df = materialize(batch_df, warehouse.spark)
                if batch_id > (tx.mark(marker_name) or progress)["batch_id"]:
                    self.apply_batch(tx, materialized_df, batch_id)
                    tx.set_mark(marker_name, {**progress, "batch_id": batch_id})
            if trigger_interval:
                self._refresh(warehouse)

        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        trigger_options = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        checkpoint_path = f"{warehouse.root}/{progress['checkpoint']}"
        return writer.trigger(**trigger_options).start(
            checkpointLocation=checkpoint_path
        )

    def catch_up(self, warehouse: Warehouse) -> None:
        """Process all currently available data, then run `refresh` if one is set."""
        self.start(warehouse).awaitTermination()
        self._refresh(warehouse)

    def _refresh(self, warehouse: Warehouse) -> None:
        if self.refresh:
            with scratch_scope(warehouse.spark), warehouse.transaction() as tx:
                self.refresh(tx)
