"""A refresh of the main catalogue that can resume after an interruption at any point."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelkeep.plans.curation.titles import TITLE_CURATION, publish_curated
from reelkeep.storage.snapshots import SnapshotStore
from reelkeep.storage.warehouse import WarehouseTable

STAGES = ("land", "transform", "load")

_DELIVERY_TAG = "delivery_id"


@dataclass(frozen=True)
class ResumableRefresh:
    """Lands, curates and loads a delivery, skipping completed stages.

    Each stage tags the version it publishes with the delivery ID. Progress is therefore stored
    with the data, and there is no separate checkpoint that could get ahead of the published data.
    """

    raw: SnapshotStore
    processed: SnapshotStore
    table: WarehouseTable

    def pending_stages(self, delivery_id: str) -> tuple[str, ...]:
        """Return the first stage that has not published this delivery and all later stages."""
        for index, store in enumerate((self.raw, self.processed, self.table.store)):
            if store.current_tag(_DELIVERY_TAG) != delivery_id:
                return STAGES[index:]
        return ()

    def run(self, delivery: DataFrame, delivery_id: str) -> tuple[str, ...]:
        """Run the pending stages and return their names."""
        pending = self.pending_stages(delivery_id)
        tags = {_DELIVERY_TAG: delivery_id}
        if "land" in pending:
            self.raw.publish(delivery, tags)
        if "transform" in pending:
            publish_curated(self.raw.read(), TITLE_CURATION, self.processed, tags)
        if "load" in pending:
            self.table.load(self.processed.read(), tags)
        else:
            # The last attempt may have stopped between committing its load and switching the table.
            self.table.serve(self.table.store.current())
        return pending
