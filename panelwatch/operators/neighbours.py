"""Approximate nearest neighbour search by Euclidean distance, without an all-pairs comparison.

Points are recursively partitioned into overlapping cells. An oversized cell samples some of its points
as pivots, and each point is assigned to the sub-cells of its nearest pivots. This repeats until each
cell fits in one task, which runs an exact search. Nearby points almost always share a cell. Dense
regions get more pivots and more levels, so skew cannot produce an oversized task. Sampling is
hash-based, so task retries are deterministic.

Each point has a fixed replication budget across all levels. The first split uses half of it and the
second uses the rest. Deeper splits only reassign the replicas to the nearest sub-cells.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from panelwatch.operators.rows import top_per_group, union_all
from panelwatch.operators.skew import broadcast_if_small, join_summary
from panelwatch.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

CELL_SIZE = 2_048
# The first split distributes the work across tasks. Each later split reshuffles all replicas, which
# is only cheaper than searching a cell directly once it exceeds the cell size by about this factor.
_RESPLIT_FACTOR = 8
_MAX_PIVOTS = 1_000
_POINTS_PER_CHUNK = 4_096
_QUERIES_PER_PRODUCT = 128
# Coordinates are clipped to this during candidate selection so that their squares do not overflow.
_MAX_COORDINATE = 1e150


def nearest_neighbours(
    points_df: DataFrame, k: int, overlap: int = 4, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each point, given a string ``id`` and a ``vector``.

    Returns ``id``, ``neighbour``, the exact ``distance`` and ``place``, the rank from 1 to ``k``.
    Each point gets ``k`` neighbours, or all other points if there are fewer. A point is assigned to
    at most ``2 * overlap`` cells, so a higher ``overlap`` improves recall at a higher cost.
    ``points_df`` is scanned twice, so materialize it if it is expensive to compute.
    """
    if cell_size <= 3 * max(overlap, k + 1):
        raise ValueError("cell_size must exceed three times both overlap and k + 1")
    points_df = points_df.select("id", "vector")
    # The search needs at most k + 1 copies of a vector. Excess duplicates use those copies as their neighbours.
    candidates_df = materialize(top_per_group(points_df, ["vector"], ["id"], k + 1))
    pairs_df = union_all(
        [
            _search_neighbours(candidates_df.drop("place"), k, overlap, cell_size),
            _excess_duplicate_neighbours(points_df, candidates_df, k),
        ]
    )
    deduped_df = (
        pairs_df.repartition("id")
        .groupBy("id", "neighbour")
        .agg(F.min("distance").alias("distance"))
    )
    return top_per_group(deduped_df, ["id"], ["distance", "neighbour"], k)


def _excess_duplicate_neighbours(
    points_df: DataFrame, candidates_df: DataFrame, k: int
) -> DataFrame:
    capped_df = candidates_df.filter(col("place") > k).select(
        "vector", col("id").alias("last_searched")
    )
    peers_df = (
        candidates_df.join(capped_df, "vector")
        .groupBy(*capped_df.columns)
        .agg(collect_list("id").alias("peers"))
    )
    excess_df = join_summary(points_df, peers_df, ["vector"]).filter(
        col("id") > col("last_searched")
    )
    return excess_df.select(
        "id", explode("peers").alias("neighbour"), lit(0.0).alias("distance")
    )


def partition_into_cells(
    points_df: DataFrame, k: int, overlap: int, cell_size: int
) -> DataFrame:
    """Return one row per point and assigned ``cell``, with the ``depth`` of that cell.

    A point is a query (``seeks`` is true) in at most ``2 * overlap`` cells. Each cell also has up to
    ``k + 1`` fallback candidates that are not queries.
    """
    members_df = points_df.withColumns(
        {"cell": lit(0).cast("bigint"), "seeks": lit(True), "depth": lit(0)}
    )
    leaf_dfs = []
    max_size = cell_size
    replication_factor = overlap
    while True:
        sizes_df = members_df.groupBy("cell").agg(count_if("seeks").alias("size"))
        oversized_df = materialize(sizes_df.filter(col("size") > max_size))
        n_oversized = oversized_df.count()
        if not n_oversized:
            return union_all([*leaf_dfs, members_df])
        oversized_df = broadcast_if_small(oversized_df, n_oversized)
        leaf_dfs.append(members_df.join(oversized_df, "cell", "left_anti"))
        assignments_df = _split_oversized_cells(
            members_df.filter("seeks").join(oversized_df, "cell"),
            k,
            overlap,
            replication_factor,
            max_size,
        )
        members_df = materialize(
            assignments_df.join(points_df.hint("merge"), "id").withColumn(
                "depth", lit(len(leaf_dfs))
            )
        )
        max_size = cell_size * _RESPLIT_FACTOR
        replication_factor = 2 if len(leaf_dfs) == 1 else 1


def _search_neighbours(
    points_df: DataFrame, k: int, overlap: int, cell_size: int
) -> DataFrame:
    cells = partition_into_cells(points_df, k, overlap, cell_size).groupBy("cell")
    return cells.applyInArrow(
        lambda cell: _search_cell(cell, k),
        "id string, neighbour string, distance double",
    )


def _split_oversized_cells(
    members_df: DataFrame, k: int, overlap: int, replication_factor: int, cell_size: int
) -> DataFrame:
    """Assign the points in oversized cells to their nearest sub-cells.

    A point gets up to ``replication_factor`` times as many sub-cells as it had oversized parent cells.
    Pivot distances are computed in chunks, each with its own copy of the cell's pivots.
    """
    # Target half the size limit so that few sub-cells need to be split again.
    target_pivots = greatest(
        ceil(2 * replication_factor * col("size") / cell_size), lit(k + 1)
    )
    sized_df = members_df.withColumns(
        {
            "n_pivots": least(target_pivots, lit(_MAX_PIVOTS)),
            "n_chunks": ceil(col("size") / _POINTS_PER_CHUNK),
        }
    )
    chunks_df = sized_df.select(
        "cell", "id", "vector", pmod(xxhash64("id"), "n_chunks").alias("chunk")
    )
    candidates_df = (
        chunks_df.groupBy("cell", "chunk")
        .cogroup(_sample_pivots_per_chunk(sized_df).groupBy("cell", "chunk"))
        .applyInArrow(
            lambda chunk, pivots: _candidate_assignments(chunk, pivots, k, overlap),
            "cell bigint, id string, seeks boolean, pivot bigint, choice bigint, distance double",
        )
    )
    sub_cell = xxhash64("cell", "pivot")
    point_window = Window.partitionBy("id", "seeks")
    rank = row_number().over(point_window.orderBy("distance", xxhash64("id", sub_cell)))
    flagged_df = candidates_df.withColumn(
        "chosen",
        rank <= replication_factor * count_if(col("choice") == 0).over(point_window),
    )
    return flagged_df.filter(col("chosen") | ~col("seeks")).select(
        "id", "seeks", sub_cell.alias("cell")
    )


def _sample_pivots_per_chunk(members_df: DataFrame) -> DataFrame:
    """Sample each cell's pivots by hash and replicate them to its chunks, without moving a whole cell to one task."""
    sample_key = pmod(xxhash64("cell", "id"), "size")
    # Pre-filter to about 2 * n_pivots + 50 points, which leaves enough pivots with very high probability.
    candidates_df = members_df.filter(sample_key < 2 * col("n_pivots") + 50)
    sampled_df = top_per_group(
        candidates_df, ["cell"], [sample_key, "id"], _MAX_PIVOTS
    ).filter(col("place") <= col("n_pivots"))
    pivots_df = materialize(sampled_df).repartition(
        members_df.sparkSession.sparkContext.defaultParallelism
    )
    return pivots_df.select(
        "cell",
        "id",
        "vector",
        explode(sequence(lit(0), col("n_chunks") - 1)).alias("chunk"),
    )


def _candidate_assignments(
    chunk: pa.Table, pivots: pa.Table, k: int, overlap: int
) -> pa.Table:
    """Pair each point in a chunk with its nearest pivots and the distance to each.

    A sub-cell may receive very few points. The first chunk therefore adds the ``k + 1`` nearest pivots
    to each sub-cell as fallback candidates (not queries), so every point gets enough neighbours.
    """
    chunk = chunk.sort_by("id")
    pivots = pivots.sort_by("id")
    centres = _to_matrix(pivots)
    vectors = _to_matrix(chunk) if chunk.num_rows else centres[:0]
    # With few pivots, nearby points need less overlap to share one.
    nearest_pivots = _nearest_indices(
        vectors, centres, min(overlap, int(np.log2(len(centres)))), spread_ties=True
    )
    fallback_pivots = _nearest_indices(
        centres, centres, k + 1 if pivots["chunk"][0].as_py() == 0 else 0
    )
    distances = np.array(
        [
            np.linalg.norm(vectors - centres[indices], axis=1)
            for indices in nearest_pivots.T
        ]
    ).T

    def build_assignments(
        points: pa.Table,
        is_query: bool,
        pivot: np.ndarray,
        rank: np.ndarray,
        distance: np.ndarray,
    ) -> pa.Table:
        columns = {
            "seeks": pa.repeat(is_query, len(points)),
            "pivot": pivot,
            "choice": rank,
            "distance": distance,
        }
        return pa.table({"cell": points["cell"], "id": points["id"]} | columns)

    pivot_ranks = np.tile(np.arange(nearest_pivots.shape[1]), len(nearest_pivots))
    query_points = chunk.drop_columns("vector").take(_row_indices(nearest_pivots))
    query_rows = build_assignments(
        query_points, True, nearest_pivots.ravel(), pivot_ranks, distances.ravel()
    )
    fallback_rows = build_assignments(
        pivots.take(fallback_pivots.ravel()),
        False,
        _row_indices(fallback_pivots),
        fallback_pivots.ravel(),
        np.zeros(fallback_pivots.size),
    )
    return pa.concat_tables([query_rows, fallback_rows])


def _search_cell(cell: pa.Table, k: int) -> pa.Table:
    """Find the exact ``k`` nearest neighbours of each query point within a cell."""
    sorted_cell = cell.sort_by([("id", "ascending"), ("seeks", "descending")])
    cell = sorted_cell.take(
        np.unique(sorted_cell["id"].to_numpy(), return_index=True)[1]
    )
    vectors = _to_matrix(cell)
    query_indices = np.flatnonzero(cell["seeks"].to_numpy())
    nearest = _nearest_indices(vectors[query_indices], vectors, k + 1)
    point_indices = query_indices[_row_indices(nearest)]
    neighbour_indices = nearest.ravel()
    pairs = {
        "id": cell["id"].take(point_indices),
        "neighbour": cell["id"].take(neighbour_indices),
        "distance": np.linalg.norm(
            vectors[point_indices] - vectors[neighbour_indices], axis=1
        ),
    }
    return pa.table(pairs).filter(point_indices != neighbour_indices)


def _nearest_indices(
    queries: np.ndarray, targets: np.ndarray, n: int, spread_ties: bool = False
) -> np.ndarray:
    """Return the indices of the ``n`` nearest targets for each query, or of all targets if there are fewer."""
    # Centre and scale to keep the dot products precise, even for cells that are tiny or far from the origin.
    centre = np.median(targets, axis=0)
    scale = np.median(np.abs(targets - centre).max(axis=1)) or 1.0
    queries = np.clip((queries - centre) / scale, -_MAX_COORDINATE, _MAX_COORDINATE)
    targets = np.clip((targets - centre) / scale, -_MAX_COORDINATE, _MAX_COORDINATE)
    half_sq_norms = (targets**2).sum(axis=1) / 2
    rng = np.random.default_rng(0)

    indices = np.empty((len(queries), min(n, len(targets))), dtype=np.int64)
    for start in range(0, len(queries), _QUERIES_PER_PRODUCT):
        batch = slice(start, start + _QUERIES_PER_PRODUCT)
        # Half the squared distance, minus a term that is constant across targets.
        costs = half_sq_norms - queries[batch] @ targets.T
        if spread_ties:
            # Break ties with jitter, or equidistant points would pick the same pivots and their cell would never shrink.
            costs += rng.uniform(0, 1e-12, costs.shape)
        for rank in range(indices.shape[1]):
            indices[batch, rank] = nearest = costs.argmin(axis=1)
            costs[np.arange(len(costs)), nearest] = np.inf
    return indices


def _row_indices(matrix: np.ndarray) -> np.ndarray:
    """Return the row index of each element of ``matrix.ravel()``."""
    return np.repeat(np.arange(len(matrix)), matrix.shape[1])


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )
