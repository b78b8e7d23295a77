"""Approximate maximum inner product search (MIPS) using shifted space-filling curves.

Each of several curves projects the vectors and sorts them by Hilbert key in range partitions. A
curve uses one of two views: unit-normalized vectors, or vectors augmented to lie on a sphere. On
the sphere, the largest inner product is the smallest distance, which finds high-norm vectors at
wider angles. A query's candidates come from a window around its position on each curve. Candidates
are scored exactly on the original vectors, and the top results per window are merged and ranked.

Curves and window sizes are calibrated against brute-force results for a sample of queries. Each
curve costs a shuffle of the vectors, so only a few of the trial curves are selected: those that
together keep the sampled queries closest to their true neighbours. The windows are then sized to
reach the target recall. Clustered vectors need narrow windows, while unstructured vectors need a
large fraction of each curve.

Rows with a null id are excluded, as are vectors that are null, empty, zero, or contain a null or
non-finite component. Shorter vectors are zero-padded. Duplicate ids resolve to the smallest vector.
Score ties are broken by the smaller id. Other columns are ignored. The result is empty if there are
no queries or no candidates.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    hypot,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    stack,
    struct,
    when,
    xxhash64,
)

from flightlens.llm.hilbert import (
    HilbertCurve,
    select_complementary_curves,
    generate_candidate_curves,
)
from flightlens.llm.partitioning import join_lookup, with_position
from flightlens.operators.keyed import top_n_per_key
from flightlens.shipping import distribute_library
from flightlens.sources.scratch import materialize

_CANDIDATES_SCHEMA = "query_id long, ids array<long>, scores array<double>"
# Maximum number of inner products a task holds in memory at once.
_SCORES_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class SearchSettings:
    """Tuning parameters for the approximate search.

    ``sample_rows`` vectors are sampled to scale the grids, and ``calibration_queries`` queries to
    size the windows. Both samples are collected to the driver, along with the ``k`` true neighbours
    of each sampled query. ``trials`` curves are generated for each of the two views, and ``curves``
    are selected in total. A task holds at most ``cell_rows`` candidates and about as many queries;
    a wider window spans multiple cells.
    """

    curves: int = 3
    trials: int = 12
    axes: int = 10
    recall: float = 0.97
    sample_rows: int = 2000
    calibration_queries: int = 256
    cell_rows: int = 16384
    seed: int = 0


@dataclass(frozen=True)
class _CurveEnsemble:
    """Hilbert curves paired with their view indices. ``radius`` is the largest candidate norm."""

    width: int
    radius: float
    curves: Sequence[tuple[int, HilbertCurve]] = ()

    def views(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the unit vectors, and the vectors augmented by one dimension to lie on a sphere."""
        points = _to_matrix(rows["vector"], self.width)
        unit_vectors = points / np.hypot.reduce(points, axis=1, initial=0)[:, None]
        scaled = np.where(
            rows["is_query"].to_numpy()[:, None], unit_vectors, points / self.radius
        )
        extra_dim = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return unit_vectors, np.column_stack(
            [scaled, np.where(extra_dim > 1e-3, extra_dim, 0)]
        )

    def keys(self, rows: pa.Table) -> np.ndarray:
        """Return the Hilbert key of each row on each curve, with shape (curves, rows)."""
        views = self.views(rows)
        return np.array(
            [curve.keys(views[view_index]) for view_index, curve in self.curves]
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each query by inner product.

    Both inputs have ``vec_id`` and ``embedding``. The result has ``query_id``, a one-based
    ``rank``, ``vec_id`` and ``score``. A query never matches the row with its own id.
    """
    distribute_library()
    entries = _cap_duplicate_vectors(_union_vectors_and_queries(vectors, queries), k)
    max_norm = F.max(when(~col("is_query"), _l2_norm(col("vector"))))
    dim, radius, n_queries = entries.agg(
        F.max(size("vector")), max_norm, count_if("is_query")
    ).first()
    if radius is None or not n_queries:
        return _merge_and_rank(
            entries.sparkSession.createDataFrame([], _CANDIDATES_SCHEMA), k
        )

    true_pairs = _sample_ground_truth_pairs(entries, dim, k, settings)
    positions = _places(
        entries, _fit_curves(_CurveEnsemble(dim, radius), entries, true_pairs, settings)
    )
    window_radius = max(
        _calibrate_window_radius(positions, true_pairs, settings.recall), k + 1
    )
    cell_rows = min(max(window_radius // 2, 4 * k), settings.cell_rows)

    def rerank(cell: pa.Table) -> pa.Table:
        query_mask = cell["is_query"].to_numpy()
        return _top_k_candidates(
            cell.filter(query_mask), cell.filter(~query_mask), dim, k
        )

    return _merge_and_rank(
        _cells(positions, window_radius, cell_rows)
        .join(entries, ["is_query", "id"])
        .groupBy("curve", "cell", "batch")
        .applyInArrow(rerank, _CANDIDATES_SCHEMA),
        k,
    )


def _union_vectors_and_queries(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Union the valid rows of both inputs as ``is_query``, ``id`` and ``vector``."""

    def select_valid_rows(rows: DataFrame, is_query: bool) -> DataFrame:
        is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
        is_nonzero = exists("embedding", lambda value: value != 0)
        return rows.filter(col("vec_id").isNotNull() & is_finite & is_nonzero).select(
            lit(is_query).alias("is_query"),
            col("vec_id").cast("long").alias("id"),
            "embedding",
        )

    combined = select_valid_rows(vectors, False).union(select_valid_rows(queries, True))
    return materialize(
        combined.groupBy("is_query", "id").agg(F.min("embedding").alias("vector"))
    )


def _cap_duplicate_vectors(entries: DataFrame, k: int) -> DataFrame:
    """Keep all queries, but only the ``k + 1`` smallest candidate ids per distinct vector.

    This is lossless: duplicates have equal scores, ties go to the smaller id, and a query excludes
    only one id. Without the cap, a heavily duplicated vector would fill a long range of each curve.
    """
    digest = struct(*(xxhash64(lit(seed), "vector") for seed in (0, 1)))
    candidates = entries.filter(~col("is_query")).select(digest.alias("key"), "id")
    cutoff_ids = materialize(
        top_n_per_key(candidates, ["key"], "id", k + 2, "copy")
        .filter(col("copy") == k + 2)
        .select("key", col("id").alias("outranked_from"))
    )
    if cutoff_ids.isEmpty():
        return entries
    entries_with_cutoff = join_lookup(entries, digest, cutoff_ids, col("id"), lit(64))
    is_below_cutoff = coalesce(col("id") < col("outranked_from"), lit(True))
    return materialize(
        entries_with_cutoff.filter(col("is_query") | is_below_cutoff).drop(
            "outranked_from"
        )
    )


def _sample_ground_truth_pairs(
    entries: DataFrame, dim: int, k: int, settings: SearchSettings
) -> DataFrame:
    """Pair sampled queries with their true neighbours, one row per endpoint (``is_query``, ``id``).

    The result has at most ``2 * k * calibration_queries`` rows, so it gets a broadcast hint.
    """
    sampled_queries = _sample(
        entries.filter("is_query"), settings.calibration_queries, settings.seed
    )

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_candidates(
                sampled_queries, pa.table(batch), dim, k
            ).to_batches()

    ground_truth = _merge_and_rank(
        entries.filter(~col("is_query")).mapInArrow(brute_force, _CANDIDATES_SCHEMA), k
    )
    endpoints = stack(lit(2), lit(True), "query_id", lit(False), "vec_id")
    true_pairs = ground_truth.select(
        "query_id", "vec_id", endpoints.alias("is_query", "id")
    )
    return broadcast(materialize(true_pairs))


def _fit_curves(
    ensemble: _CurveEnsemble,
    entries: DataFrame,
    true_pairs: DataFrame,
    settings: SearchSettings,
) -> _CurveEnsemble:
    """Select the trial curves with the fewest sampled candidates between each pair's endpoints."""
    sample = _sample(
        entries.filter(~col("is_query")), settings.sample_rows, settings.seed
    )
    rng = np.random.default_rng(settings.seed)
    curves = [
        (view_index, curve)
        for view_index, points in enumerate(ensemble.views(sample))
        for curve in generate_candidate_curves(
            points, settings.trials, settings.axes, rng
        )
    ]
    trial_ensemble = replace(ensemble, curves=curves)
    endpoints = entries.join(true_pairs, ["is_query", "id"]).toArrow()
    endpoints = endpoints.sort_by(
        [(name, "ascending") for name in ("query_id", "vec_id", "is_query")]
    )
    ranks = np.array(
        [
            *map(
                np.searchsorted,
                np.sort(trial_ensemble.keys(sample)),
                trial_ensemble.keys(endpoints),
            )
        ]
    )
    selected_indices = select_complementary_curves(
        np.abs(ranks[:, ::2] - ranks[:, 1::2]), settings.curves
    )
    return replace(ensemble, curves=[curves[index] for index in selected_indices])


def _places(entries: DataFrame, ensemble: _CurveEnsemble) -> DataFrame:
    """Compute each entry's ``position`` on each ``curve`` as the number of preceding candidates.

    A query sorts before candidates with the same key, next to the smallest ids, which win ties.
    """

    @arrow_udf("array<long>")
    def curve_keys(vector: pa.Array, is_query: pa.Array) -> pa.Array:
        keys = ensemble.keys(pa.table({"vector": vector, "is_query": is_query}))
        return pa.array(list(keys.T), pa.list_(pa.int64()))

    keys = materialize(
        entries.withColumn("keys", curve_keys("vector", "is_query")).drop("vector")
    )
    exploded_keys = keys.select(
        "is_query", "id", posexplode("keys").alias("curve", "hilbert_key")
    )
    sort_cols = ["curve", "hilbert_key", desc("is_query"), "id"]
    return materialize(
        with_position(exploded_keys, sort_cols, ~col("is_query")).drop("hilbert_key")
    )


def _calibrate_window_radius(
    positions: DataFrame, true_pairs: DataFrame, recall: float
) -> int:
    """Return the window radius needed to reach the target recall on the ground-truth pairs."""
    min_distances = (
        positions.join(true_pairs, ["is_query", "id"])
        .repartition("query_id", "vec_id")
        .groupBy("query_id", "vec_id", "curve")
        .agg((F.max("position") - F.min("position")).alias("apart"))
        .groupBy("query_id", "vec_id")
        .agg(F.min("apart").alias("apart"))
        .toArrow()["apart"]
    )
    return (
        int(np.quantile(min_distances.to_numpy(), recall, method="higher"))
        if len(min_distances)
        else 0
    )


def _cells(positions: DataFrame, window_radius: int, cell_rows: int) -> DataFrame:
    """Assign entries to (``curve``, ``cell``, ``batch``) groups.

    A query is assigned to every cell its window overlaps. Cells with many queries are salted into
    multiple batches, with the cell's candidates replicated to each batch.
    """
    entry_radius = when(col("is_query"), window_radius).otherwise(0)
    first_cell = floor(greatest(col("position") - entry_radius, lit(0)) / cell_rows)
    last_cell = floor((col("position") + entry_radius) / cell_rows)
    cell_entries = positions.withColumn(
        "cell", explode(sequence(first_cell, last_cell))
    )
    query_counts = cell_entries.filter("is_query").groupBy("curve", "cell").count()
    batch_counts = materialize(
        query_counts.withColumn("count", ceil(col("count") / cell_rows))
    )
    salt = pmod(xxhash64("id"), "count")
    all_salts = sequence(lit(0), col("count") - 1)
    batch = explode(when(col("is_query"), array(salt)).otherwise(all_salts))
    return cell_entries.join(batch_counts, ["curve", "cell"]).select(
        "curve", "cell", batch.alias("batch"), "is_query", "id"
    )


def _top_k_candidates(
    queries: pa.Table, candidates: pa.Table, dim: int, k: int
) -> pa.Table:
    """Return the top ``k`` candidates for each query by inner product.

    A matrix product selects a shortlist. Its rounding error depends on a row's position in the
    block, so shortlisted pairs are rescored in component order to give equal vectors equal scores.
    """
    ids = candidates["id"].to_numpy()
    points = _to_matrix(candidates["vector"], dim)
    query_ids = queries["id"].to_numpy()
    query_vectors = _to_matrix(queries["vector"], dim)
    tolerance = 4 * dim * np.finfo(float).eps * np.abs(points).max(initial=0)
    top_ids, top_scores = [], []
    block_size = max(1, _SCORES_PER_BLOCK // max(len(ids), 1))
    for start in range(0, len(query_vectors), block_size):
        block = query_vectors[start : start + block_size]
        candidate_mask = query_ids[start : start + block_size, None] != ids
        if len(ids) > k:
            approx_scores = np.where(candidate_mask, block @ points.T, -np.inf)
            threshold = np.partition(approx_scores, -k, axis=1)[
                :, -k
            ] - tolerance * np.abs(block).sum(axis=1)
            candidate_mask &= ~(approx_scores < threshold[:, None])
        for query, shortlist in zip(block, map(np.flatnonzero, candidate_mask)):
            scores = np.cumsum(points[shortlist] * query, axis=1)[:, -1]
            top_indices = np.lexsort((ids[shortlist], -scores))[:k]
            top_ids.append(ids[shortlist[top_indices]])
            top_scores.append(scores[top_indices])
    return pa.table(
        {
            "query_id": query_ids,
            "ids": pa.array(top_ids, pa.list_(pa.int64())),
            "scores": pa.array(top_scores, pa.list_(pa.float64())),
        }
    )


def _merge_and_rank(found: DataFrame, k: int) -> DataFrame:
    """Merge each query's candidate lists into a ranked top ``k``, deduplicating across windows."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        found.select(
            "query_id", inline(arrays_zip("ids", "scores")).alias("vec_id", "score")
        )
        .select(
            "query_id", dense_rank().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
        .distinct()
    )


def _sample(entries: DataFrame, rows: int, seed: int) -> pa.Table:
    return entries.orderBy(xxhash64(lit(seed), "id")).limit(rows).toArrow()


def _l2_norm(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: hypot(acc, x))


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    list_array = vectors.combine_chunks()
    matrix = np.zeros((len(list_array), dim))
    value_mask = np.arange(dim) < list_array.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = list_array.flatten().to_numpy()
    return matrix
