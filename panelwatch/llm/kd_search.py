"""Exact top-k inner product search, with one KD-tree per candidate shard.

Each query first searches a single shard. Its k-th best hit is then used as a threshold in all other
shards, which prune any node whose bounding box cannot contain a better hit.
"""

from __future__ import annotations

import heapq
import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from panelwatch.runtime import materialize

_INT64_INFO = np.iinfo(np.int64)
_HITS_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("serial", "query_id", "vec_id", "score")}
)


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``. Null if the vector or any component is null or non-finite."""
    values = embedding.cast("array<double>")
    is_finite = forall(values, lambda value: F.abs(value) < math.inf)
    return when(is_finite, transform(values, lambda value: floor(value * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    shard_rows: int = 16_384,
    block_rows: int = 8_192,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both DataFrames need ``vec_id`` and ``vector`` (an integer array); other columns are ignored. Each task
    holds one shard of about ``shard_rows`` candidates and one block of about ``block_rows`` queries. Rows
    are hash-partitioned by a generated row id, so duplicate vectors cause no skew. Nothing is broadcast.

    A query never matches its own id. Ties are broken by the smaller ``vec_id``. Rows with a null id, vector
    or component are dropped. Duplicate candidates are kept; duplicate queries are deduplicated.
    Shorter vectors are zero-padded, and scores are clamped to the int64 range. If there are fewer than
    ``k`` candidates, all are returned. The result is empty if either input is empty.
    """
    candidates_df = _materialize_with_row_ids(_filter_valid_vectors(candidates))
    queries_df = _materialize_with_row_ids(_filter_valid_vectors(queries).distinct())
    n_shards = max(1, -(-candidates_df.count() // shard_rows))
    n_queries = queries_df.count()
    assigned_shard = pmod(xxhash64("serial"), lit(n_shards)).cast("int")

    def search_shards(
        sharded_queries: DataFrame, queries_per_shard: float
    ) -> DataFrame:
        n_blocks = max(1, math.ceil(queries_per_shard / block_rows))
        blocks = sharded_queries.withColumn(
            "block", pmod(F.hash("serial"), lit(n_blocks))
        )
        shards = candidates_df.select(
            "vec_id",
            "vector",
            assigned_shard.alias("shard"),
            _explode_range(n_blocks).alias("block"),
        )
        tiles = blocks.groupBy("shard", "block").cogroup(
            shards.groupBy("shard", "block")
        )
        schema = ", ".join(f"{name} long" for name in _HITS_SCHEMA.names)
        return tiles.applyInArrow(partial(_search_tile, k, leaf_rows), schema)

    null_threshold = lit(None).cast("struct<score: long, vec_id: long>")
    initial_hits = materialize(
        search_shards(
            queries_df.withColumns({"shard": assigned_shard, "bar": null_threshold}),
            n_queries / n_shards,
        )
    )
    thresholds = (
        _top_k_hits(initial_hits, k)
        .filter(col("rank") == k)
        .select("serial", struct("score", "vec_id").alias("bar"))
    )
    with_thresholds = queries_df.join(thresholds.hint("merge"), "serial", "left")
    fanout_queries = with_thresholds.withColumn(
        "shard", _explode_range(n_shards)
    ).filter(col("shard") != assigned_shard)
    return _top_k_hits(
        initial_hits.union(search_shards(fanout_queries, n_queries)), k
    ).select("query_id", "rank", "vec_id", "score")


class KDTree:
    """KD-tree that splits points at the median of their widest axis and stores tight bounding boxes.

    Node ``n`` has children ``2n`` and ``2n + 1``. Hits are ``(-score, id)`` tuples, so the best sorts first.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> None:
        self._leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self._forks: dict[int, tuple[np.ndarray, list[int]]] = {}
        self.leaves_opened = 0
        stack = [(1, ids, points)]
        while stack:
            node, ids, points = stack.pop()
            if len(ids) <= leaf_rows:
                self._leaves[node] = ids, points
                continue
            order = np.lexsort(
                (ids, points[:, np.ptp(points, axis=0).argmax()].astype(np.int64))
            )
            halves = [(ids[rows], points[rows]) for rows in np.array_split(order, 2)]
            boxes = np.array(
                [
                    np.concatenate([half.min(axis=0), half.max(axis=0)])
                    for _, half in halves
                ]
            )
            self._forks[node] = boxes, [int(child_ids.min()) for child_ids, _ in halves]
            stack += [(child, *half) for child, half in enumerate(halves, 2 * node)]

    def search(
        self, query: np.ndarray, query_id: int, k: int, bar: tuple = (math.inf, 0)
    ) -> list[tuple[int, int]]:
        """Return the top ``k`` hits that beat the threshold ``bar``, using best-first search.

        A node's best possible hit combines the score of its highest-scoring bounding box corner with its minimum id.
        """
        corner_weights = np.concatenate([np.minimum(query, 0), np.maximum(query, 0)])
        top_hits, frontier = [], [((-math.inf, 0), 1)]
        while frontier and frontier[0][0] < bar:
            _, node = heapq.heappop(frontier)
            if node in self._forks:
                boxes, min_ids = self._forks[node]
                for side, upper_bound in enumerate(
                    _inner_products(boxes, corner_weights).tolist()
                ):
                    heapq.heappush(
                        frontier, ((-upper_bound, min_ids[side]), 2 * node + side)
                    )
                continue
            self.leaves_opened += 1
            ids, points = self._leaves[node]
            scores = _inner_products(points, query)
            if len(rows := (scores >= -bar[0]).nonzero()[0]):
                hits = (
                    (-score, vec_id)
                    for score, vec_id in zip(scores[rows].tolist(), ids[rows].tolist())
                )
                top_hits = sorted(
                    [
                        *top_hits,
                        *(hit for hit in hits if hit < bar and hit[1] != query_id),
                    ]
                )[:k]
                bar = top_hits[-1] if len(top_hits) == k else bar
        return top_hits


def _inner_products(rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
    products = rows @ vector
    return (
        products.clip(_INT64_INFO.min, _INT64_INFO.max)
        if products.dtype == object
        else products
    )


def _search_tile(
    k: int, leaf_rows: int, queries: pa.Table, shard: pa.Table
) -> pa.Table:
    hits = []
    if queries.num_rows and shard.num_rows:
        vectors = _to_matrix(
            pa.chunked_array([*queries["vector"].chunks, *shard["vector"].chunks])
        )
        tree = KDTree(
            shard["vec_id"].to_numpy(), vectors[queries.num_rows :], leaf_rows
        )
        query_columns = queries.select(["serial", "vec_id", "bar"]).to_pydict().values()
        for vector, row_id, query_id, kth_hit in zip(vectors, *query_columns):
            threshold = (
                (-kth_hit["score"], kth_hit["vec_id"]) if kth_hit else (math.inf, 0)
            )
            hits += [
                (row_id, query_id, vec_id, -int(neg_score))
                for neg_score, vec_id in tree.search(vector, query_id, k, threshold)
            ]
    return pa.Table.from_arrays(
        list(np.array(hits, np.int64).reshape(-1, 4).T), schema=_HITS_SCHEMA
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as zero-padded rows, using float64 if all inner products stay exact and Python ints otherwise."""
    lengths = pc.list_value_length(vectors).to_numpy()
    n_dims = max(1, int(lengths.max()))
    matrix = np.zeros((len(lengths), n_dims), np.int64)
    matrix[np.arange(n_dims) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    max_abs = max(int(matrix.max()), -int(matrix.min()))
    return matrix.astype(np.float64 if n_dims * max_abs**2 < 2**53 else object)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed_df.filter(
        col("vec_id").isNotNull()
        & forall("vector", lambda component: component.isNotNull())
    )


def _materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique row id, ``serial``, and materialize the result so ids stay stable across task retries."""
    return materialize(df.withColumn("serial", monotonically_increasing_id()))


def _explode_range(n: int) -> Column:
    return explode(sequence(lit(0), lit(n - 1)))


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("serial").orderBy(desc("score"), "vec_id")
    return hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
