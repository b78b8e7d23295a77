"""Start streaming queries that apply their micro-batches to a warehouse.

Spark replays the last batch after a restart. Every handler merges on the polls' own timestamps and
IDs, so writes are idempotent and tolerate replayed, duplicate and late polls. For the same reason
there are no watermarks: a correction is applied however late it arrives. Each batch deletes its
scratch data and the table data superseded by earlier batches.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flightlens.functions.text import quoted
from flightlens.operators.columns import with_columns
from flightlens.plans.warehouse import Warehouse
from flightlens.schemas import INPUT_SCHEMAS
from flightlens.sources.inputs import InputTables
from flightlens.sources.retention import bounded_storage

SHORTEST_INTERVAL, LONGEST_INTERVAL = 5, 120


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: run every ``interval_minutes``, or ``drain`` the available data and stop."""

    interval_minutes: int = 30
    drain: bool = False
    files_per_batch: int | None = None

    def __post_init__(self):
        if not SHORTEST_INTERVAL <= self.interval_minutes <= LONGEST_INTERVAL:
            raise ValueError(
                f"the interval must be {SHORTEST_INTERVAL} to {LONGEST_INTERVAL} minutes"
            )


HALF_HOURLY_TRIGGER = TriggerConfig()
DRAIN_TRIGGER = TriggerConfig(drain=True)


def start_stream(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    handler: Callable[[DataFrame, int], object],
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Call ``handler(batch, batch_id)`` per micro-batch, resuming from the checkpoint ``name``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with bounded_storage(warehouse.spark):
            handler(batch, batch_id)

    interval = f"{trigger.interval_minutes} minutes"
    return (
        df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.checkpoint_folder(name))
        .trigger(
            **(
                {"availableNow": True}
                if trigger.drain
                else {"processingTime": interval}
            )
        )
        .start()
    )


def stream_feeds(
    inputs: InputTables, feeds: tuple[str, ...], trigger: TriggerConfig
) -> DataFrame:
    """Union several poll tables into one stream so that they share a checkpoint."""
    streams = [
        with_columns(inputs.stream(feed, trigger.files_per_batch), feed=quoted(feed))
        for feed in feeds
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


def get_feed_polls(batch: DataFrame, feed: str) -> DataFrame:
    """Select one feed's polls from a ``stream_feeds`` micro-batch."""
    return batch.filter(f"feed = {quoted(feed)}").select(*INPUT_SCHEMAS[feed])
