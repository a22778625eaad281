"""Exact top-k vector search, pruned with segment statistics at several resolutions.

Split two vectors into segments of n components. Their squared distance is at least the sum over the
segments of n * ((difference of means)^2 + (difference of standard deviations)^2); see Hwang, Han
and Ahn, "A fast nearest neighbor search algorithm by nonlinear embedding" (CVPR 2012). Given the
norms, that lower bound also gives an upper bound on the inner product. Shorter segments give
tighter bounds, so pairs are pruned from coarse to fine and only the remainder are scored exactly.

Queries and candidates are hash-partitioned into blocks of bounded size, and each task searches one
block of candidates for one block of queries. No vectors are broadcast or collected.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count_if,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tillcast.functions.columns import with_pushdown_barrier

METRICS = ("inner_product", "euclidean")

# Below this squared norm, inner products cannot overflow. Squared distances can be 4x as large.
_MAX_SQUARED_NORM = {"long": 9.2e18, "double": 1e300}

_PAIRS_AT_ONCE, _VALUES_AT_ONCE = 1 << 20, 1 << 17

# Relax each pair's bound by this fraction of its squared norms to allow for rounding error.
_BOUND_TOLERANCE = 1e-9


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component x to floor(scale * x), or null if it is null, non-finite or too large."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    segment_lengths: Sequence[int] = (32, 8, 2),
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for up to k best candidates per query.

    Both inputs need `vec_id` and `vector`; other columns are ignored. The score is the inner
    product, or the negative squared distance for 'euclidean'. It is a long if all components are
    integers. Ties go to the smaller ID, and candidates with the query's own ID are excluded.

    Rows are dropped if the ID or vector is null, a component is null or non-finite, or scores
    could overflow. Shorter vectors are zero-padded. Duplicate candidates are ranked separately;
    queries are deduplicated by ID, keeping the lexicographically smallest vector. A block holds
    about `block_values` components, which affects partitioning but not results.
    """
    if metric not in METRICS:
        raise ValueError(f"Unknown metric {metric!r}; choose from {METRICS}.")
    element_types = [
        df.schema["vector"].dataType.elementType for df in (queries, candidates)
    ]
    dtype = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    max_squared_norm = _MAX_SQUARED_NORM[dtype] / (4 if metric == "euclidean" else 1)
    queries, candidates = (
        _filter_valid_vectors(df, dtype, max_squared_norm)
        for df in (queries, candidates)
    )
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, metric, segment_lengths)

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        _partition_into_tiles(queries, candidates, block_values)
        .groupBy("tile")
        .applyInArrow(search, f"query_id long, vec_id long, score {dtype}")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(
    df: DataFrame, dtype: str, max_squared_norm: float
) -> DataFrame:
    vector = with_pushdown_barrier(col("vector").cast(f"array<{dtype}>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda total, x: total + x.cast("double") * x
    )
    return df.select(col("vec_id").cast("long"), vector.alias("vector")).filter(
        col("vec_id").isNotNull() & (squared_norm < max_squared_norm)
    )


def _partition_into_tiles(
    queries: DataFrame, candidates: DataFrame, block_values: int
) -> DataFrame:
    """Replicate each row for every block of the other input, with one partition per block pair."""
    is_query = col("is_query")
    rows = queries.withColumn("is_query", lit(True))
    rows = rows.union(candidates.withColumn("is_query", lit(False)))
    *counts, dim = rows.agg(
        count_if(is_query), count_if(~is_query), F.max(size("vector"))
    ).first()
    query_blocks, candidate_blocks = (
        math.ceil(max(n, 1) * (dim or 1) / block_values) for n in counts
    )
    candidate_blocks = max(
        candidate_blocks,
        rows.sparkSession.sparkContext.defaultParallelism // query_blocks,
    )

    block_id = pmod(
        xxhash64("vec_id", "vector"),
        when(is_query, query_blocks).otherwise(candidate_blocks),
    )
    other_block_id = explode(
        sequence(lit(0), when(is_query, candidate_blocks).otherwise(query_blocks) - 1)
    )
    tile = when(is_query, block_id * candidate_blocks + col("other")).otherwise(
        col("other") * candidate_blocks + block_id
    )
    return (
        rows.withColumn("other", other_block_id)
        .select("vec_id", "vector", "is_query", tile.cast("int").alias("tile"))
        .repartitionById(query_blocks * candidate_blocks, "tile")
    )


class _VectorBlock(NamedTuple):
    """Vectors sorted by ID, with their segment statistics from coarse to fine."""

    ids: np.ndarray
    vectors: np.ndarray
    squared_norms: np.ndarray
    levels: list[np.ndarray]


def _build_block(
    rows: pa.Table, dim: int, segment_lengths: Sequence[int]
) -> _VectorBlock:
    rows = rows.sort_by("vec_id")
    list_array = rows["vector"].combine_chunks()
    values = list_array.flatten().to_numpy()
    vectors = np.zeros((len(rows), dim), values.dtype)
    vectors[np.arange(dim) < list_array.value_lengths().to_numpy()[:, None]] = values
    levels = []
    for length in segment_lengths:
        segments = vectors.reshape(len(rows), dim // length, length)
        levels.append(
            math.sqrt(length) * np.hstack([segments.mean(2), segments.std(2)])
        )
    return _VectorBlock(
        rows["vec_id"].to_numpy(), vectors, (vectors * vectors).sum(1), levels
    )


def _search_tile(
    tile: pa.Table, k: int, metric: str, segment_lengths: Sequence[int]
) -> pa.Table:
    alignment = math.lcm(*segment_lengths)
    dim = alignment * max(
        1, math.ceil(pc.max(pc.list_value_length(tile["vector"])).as_py() / alignment)
    )
    queries = _build_block(tile.filter(tile["is_query"]), dim, segment_lengths)
    candidates = _build_block(
        tile.filter(pc.invert(tile["is_query"])), dim, segment_lengths
    )

    dtype = queries.vectors.dtype
    min_score = np.iinfo(dtype).min if dtype.kind == "i" else -np.inf
    thresholds = np.full(len(queries.ids), min_score, dtype)
    top_matches = np.empty(0, int), np.empty(0, int), np.empty(0, dtype)

    # Start with small chunks to raise the pruning thresholds before most candidates are scanned.
    start = 0
    max_chunk_size = max(1, _PAIRS_AT_ONCE // max(1, len(queries.ids)))
    while start < len(candidates.ids):
        stop = min(len(candidates.ids), start + min(max_chunk_size, start + 2 * k))
        query_idx, candidate_idx = _prune_candidate_pairs(
            queries, candidates, np.arange(start, stop), thresholds, metric
        )
        scores = _score_pairs(queries, candidates, query_idx, candidate_idx, metric)
        # IDs are ascending, so a candidate that ties with the k-th best loses the tie-break.
        qualifies = (scores > thresholds[query_idx]) & (
            queries.ids[query_idx] != candidates.ids[candidate_idx]
        )
        query_idx, candidate_idx, scores = (
            np.concatenate([old, new[qualifies]])
            for old, new in zip(top_matches, (query_idx, candidate_idx, scores))
        )
        order = np.lexsort((candidate_idx, -scores, query_idx))
        rank = (
            np.arange(len(order))
            - np.searchsorted(query_idx[order], query_idx[order])
            + 1
        )
        thresholds[query_idx[order[rank == k]]] = scores[order[rank == k]]
        top_matches = tuple(
            values[order[rank <= k]] for values in (query_idx, candidate_idx, scores)
        )
        start = stop

    query_idx, candidate_idx, scores = top_matches
    return pa.table(
        {
            "query_id": queries.ids[query_idx],
            "vec_id": candidates.ids[candidate_idx],
            "score": scores,
        }
    )


def _prune_candidate_pairs(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    candidate_idx: np.ndarray,
    thresholds: np.ndarray,
    metric: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs that pass pruning at every resolution."""
    query_idx = np.arange(len(queries.ids))
    pair_mask = np.ones((len(query_idx), len(candidate_idx)), bool)
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        norms = np.add.outer(
            queries.squared_norms[query_idx].astype(float),
            candidates.squared_norms[candidate_idx],
        )
        min_distance = (1 - _BOUND_TOLERANCE) * norms - 2 * query_stats[
            query_idx
        ] @ candidate_stats[candidate_idx].T
        max_score = (
            -min_distance if metric == "euclidean" else (norms - min_distance) / 2
        )
        pair_mask &= max_score >= thresholds[query_idx, None]
        query_mask = pair_mask.any(1)
        candidate_mask = pair_mask.any(0)
        query_idx = query_idx[query_mask]
        candidate_idx = candidate_idx[candidate_mask]
        pair_mask = pair_mask[query_mask][:, candidate_mask]
    rows, columns = np.nonzero(pair_mask)
    return query_idx[rows], candidate_idx[columns]


def _score_pairs(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
    metric: str,
) -> np.ndarray:
    scores = np.empty(len(query_idx), queries.vectors.dtype)
    batch_size = max(1, _VALUES_AT_ONCE // queries.vectors.shape[1])
    for start in range(0, len(query_idx), batch_size):
        batch = slice(start, start + batch_size)
        left = queries.vectors[query_idx[batch]]
        right = candidates.vectors[candidate_idx[batch]]
        if metric == "euclidean":
            left, right = left - right, right - left
        scores[batch] = np.einsum("ij,ij->i", left, right)
    return scores
