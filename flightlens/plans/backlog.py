"""Split a backlog into several runs, so that a failure only loses the work of one run."""

from pyspark.sql import DataFrame

from flightlens.plans.reporting import collect_metrics


def split_into_runs(df: DataFrame, time_column: str, num_runs: int) -> list[DataFrame]:
    """Split rows into equal-width ranges of a non-null timestamp column, oldest first."""
    time_range = collect_metrics(
        df,
        first=f"unix_micros(min({time_column}))",
        last=f"unix_micros(max({time_column}))",
    )
    if time_range["first"] is None:
        return [df]
    duration_micros = time_range["last"] + 1 - time_range["first"]
    boundaries = [
        f"timestamp_micros({time_range['first'] + duration_micros * i // num_runs}L)"
        for i in range(num_runs + 1)
    ]
    return [
        df.filter(f"{time_column} >= {start} AND {time_column} < {end}")
        for start, end in zip(boundaries, boundaries[1:])
    ]
