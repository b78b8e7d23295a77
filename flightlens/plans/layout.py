"""Job that rebuckets tables as a warehouse grows."""

from flightlens.plans.reporting import Report, log_report
from flightlens.plans.warehouse import Warehouse

BUCKETED_TABLES = ("features", "predictions", "status")


def rebucket(warehouse: Warehouse, num_buckets: int) -> Report:
    """Rewrite features, predictions and status into ``num_buckets`` buckets; 0 disables bucketing.

    The data is unchanged and all tables are committed atomically. Later jobs keep the bucket count.
    Reports the row count of each rewritten table; tables already at the target count are skipped.
    Missing predictions and status tables are created empty so that they also record the count.
    Raises if the features table does not exist.
    """
    row_counts = {}
    with warehouse.with_buckets(num_buckets).all_or_nothing() as staged:
        for name in BUCKETED_TABLES:
            table = getattr(staged, name)
            if table.bucket_count() != num_buckets:
                row_counts[name] = table.replace(table.read(), allow_empty=True)
    return log_report("rebucket", **row_counts)
