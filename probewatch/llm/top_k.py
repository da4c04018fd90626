"""Exact top-k inner product search using distributed histogram selection.

Queries are broadcast in blocks to avoid shuffling the candidates. Each pass scores all candidates
and builds a score histogram per query. The merged histogram identifies the bin containing the kth
highest score, and the next pass subdivides only that bin. Once every threshold is known, a final
pass keeps the scores at or above it. Only bin counts and top candidates are ever shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    desc,
    floor,
    forall,
    row_number,
    transform,
)

from probewatch.llm.support.arrays import owners, segment_positions
from probewatch.llm.support.frames import iter_query_blocks
from probewatch.storage.formats import write_parquet
from probewatch.storage.scratch import materialize, create_scratch_folder, scratch_scope

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"

_LONG = np.iinfo(np.int64)
_TILE_SCORES = 1 << 20


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and `vector`, quantizing each component x of `embedding` to floor(scale * x).

    Rows with a null ID or embedding, or with a null or non-finite component, are dropped.
    """
    components = col("embedding").cast("array<double>")
    all_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    vector = transform(components, lambda x: floor(x * scale))
    return embeddings.filter(col("vec_id").isNotNull() & all_finite).select(
        col("vec_id").cast("bigint"), vector.alias("vector")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    bin_bits: int = 8,
    block_bytes: int = 16_000_000,
) -> DataFrame:
    """Return each query's `k` highest inner products as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs use the format returned by `quantize_embeddings`. A query never matches its own ID,
    ties are broken by the smaller ID, and a query with fewer than `k` candidates returns them all.
    Duplicate rows count as separate queries and candidates. Vectors of unequal length are
    zero-padded, and scores that overflow 64 bits saturate. An empty input gives an empty result.

    Args:
        bin_bits: Each histogram has 2 ** bin_bits bins. More bins require fewer passes.
        block_bytes: The per-task memory limit for a block of queries and their histograms.
    """
    if k < 1 or bin_bits < 1:
        raise ValueError("k and bin_bits must be at least 1")
    spark = candidates.sparkSession
    folder = create_scratch_folder(spark)

    def estimate_bytes(query: Row) -> int:
        return 8 * (len(query.vector) + 2**bin_bits)

    with scratch_scope():
        candidates = materialize(candidates.select("vec_id", "vector"))
        min_max_df = candidates.agg(
            F.min(array_min("vector")), F.max(array_max("vector"))
        )
        max_abs_component = max(abs(value or 0) for value in min_max_df.first())
        blocks = iter_query_blocks(
            queries.select("vec_id", "vector"), estimate_bytes, block_bytes
        )
        for block_id, block in enumerate(blocks):
            vectors = _to_padded_matrix(
                pa.array([query.vector for query in block], pa.list_(pa.int64()))
            )
            block_bc = spark.sparkContext.broadcast(
                (np.array([q.vec_id for q in block]), vectors)
            )
            ranges = _Ranges.holding_all(block, max_abs_component, k)
            while len(ranges.open):
                ranges.narrow(
                    _compute_histograms(candidates, block_bc, ranges, bin_bits),
                    bin_bits,
                )
            write_parquet(
                _rank_top_candidates(candidates, block_bc, ranges.low, k),
                f"{folder}/{block_id}",
            )
            block_bc.destroy()
    return spark.read.schema(RESULT_SCHEMA).parquet(folder, recursiveFileLookup=True)


@dataclass
class _Ranges:
    """Per-query score ranges [`low`, `high`] whose `wanted` highest scores belong to the top k.

    Attributes:
        open: The indices of queries whose range still contains both top-k and lower scores.
    """

    low: np.ndarray
    high: np.ndarray
    wanted: np.ndarray
    open: np.ndarray

    @classmethod
    def holding_all(
        cls, block: Sequence[Row], max_abs_component: int, k: int
    ) -> "_Ranges":
        bounds = [sum(map(abs, query.vector)) * max_abs_component for query in block]
        low = np.array([max(-bound, _LONG.min) for bound in bounds])
        high = np.array([min(bound, _LONG.max) for bound in bounds])
        return cls(low, high, np.full(len(block), k), np.arange(len(block)))

    def shifts(self, bin_bits: int) -> list[int]:
        """Return the base-2 logarithm of the bin width for each query."""
        spans = (high - low for low, high in zip(self.low.tolist(), self.high.tolist()))
        return [max(span.bit_length() - bin_bits, 0) for span in spans]

    def narrow(self, boundary_bins: Sequence[Row], bin_bits: int) -> None:
        """Shrink each range to its boundary bin. Queries without one have too few candidates."""
        shifts, unresolved = self.shifts(bin_bits), []
        for query, bin_index, count_in_bin, count_above in boundary_bins:
            low = int(self.low[query]) + (bin_index << shifts[query])
            self.low[query] = low
            self.high[query] = min(
                int(self.high[query]), low + (1 << shifts[query]) - 1
            )
            self.wanted[query] -= count_above
            if count_in_bin > self.wanted[query] and low < self.high[query]:
                unresolved.append(query)
        self.open = np.array(sorted(unresolved), np.int64)


def _compute_histograms(
    candidates: DataFrame, block_bc: Broadcast, ranges: _Ranges, bin_bits: int
) -> list[Row]:
    """Return the bin of each unresolved query's kth score, with the counts in and above it."""
    active = ranges.open
    remaining_k = ranges.wanted[ranges.open]
    low = ranges.low[active, None]
    high = ranges.high[active, None]
    shift = np.array(ranges.shifts(bin_bits), np.uint64)[active, None]

    def bin_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(active), 2**bin_bits), np.int64)
        bin_offsets = np.arange(len(active))[:, None] << bin_bits
        for _, scores, eligible in _score_tiles(batches, block_bc, active):
            bins = ((scores - low).view(np.uint64) >> shift).view(
                np.int64
            ) + bin_offsets
            in_range = eligible & (scores >= low) & (scores <= high)
            counts += np.bincount(bins[in_range], minlength=counts.size).reshape(
                counts.shape
            )
        # Prune bins with enough higher scores in this task alone: they cannot hold the kth score.
        count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query, bins = np.nonzero((counts > 0) & (count_above < remaining_k[:, None]))
        columns = [active[query], remaining_k[query], bins, counts[query, bins]]
        yield pa.record_batch(columns, ["query", "wanted", "bin", "in_bin"])

    bin_window = Window.partitionBy("query").orderBy(desc("bin"))
    return (
        candidates.mapInArrow(
            bin_scores, "query bigint, wanted bigint, bin bigint, in_bin bigint"
        )
        .groupBy("query", "wanted", "bin")
        .agg(F.sum("in_bin").alias("in_bin"))
        .withColumn("above", F.sum("in_bin").over(bin_window) - col("in_bin"))
        .filter("above < wanted AND above + in_bin >= wanted")
        .select("query", "bin", "in_bin", "above")
        .collect()
    )


def _rank_top_candidates(
    candidates: DataFrame, block_bc: Broadcast, threshold: np.ndarray, k: int
) -> DataFrame:
    """Rank the scores at or above each query's threshold, dropping excess ties within each task."""

    def select_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((3, 0), np.int64)
        for ids, scores, eligible in _score_tiles(
            batches, block_bc, np.arange(len(threshold))
        ):
            query, column = np.nonzero(eligible & (scores >= threshold[:, None]))
            best = np.hstack([best, [query, ids[column], scores[query, column]]])
            best = best[:, np.lexsort([best[1], ~best[2], best[0]])]
            best = best[:, segment_positions(np.bincount(best[0])) < k]
        query_ids, _ = block_bc.value
        yield pa.record_batch(
            [query_ids[best[0]], *best], ["query_id", "query", "vec_id", "score"]
        )

    rank_window = Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    return (
        candidates.mapInArrow(
            select_top_k, "query_id bigint, query bigint, vec_id bigint, score bigint"
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _score_tiles(
    batches: Iterator[pa.RecordBatch], block_bc: Broadcast, active: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield candidate IDs, scores for the `active` queries, and a mask excluding self-matches."""
    query_ids, queries = (column[active] for column in block_bc.value)
    tile_rows = max(1, _TILE_SCORES // max(queries.shape))
    for batch in batches:
        for start in range(0, batch.num_rows, tile_rows):
            tile = batch.slice(start, tile_rows)
            ids = tile["vec_id"].to_numpy()
            scores = _inner_products(
                queries, _to_padded_matrix(tile["vector"], queries.shape[1])
            )
            yield ids, scores, query_ids[:, None] != ids


def _to_padded_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Build a zero-padded matrix with one row per vector.

    Components beyond `width` are dropped, since they would only be multiplied by zero.
    """
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    width = lengths.max() if width is None else width
    matrix = np.zeros((len(vectors), width), np.int64)
    positions = segment_positions(lengths)
    in_bounds = positions < width
    matrix[owners(lengths)[in_bounds], positions[in_bounds]] = values[in_bounds]
    return matrix


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, clamped to the int64 range.

    Doubles are exact below 2 ** 53, so pairs that could exceed that are recomputed with integers.
    """
    left = queries.astype(np.float64)
    right = candidates.astype(np.float64)
    scores = left @ right.T
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2**52:
        return scores.astype(np.int64)
    may_lose_precision = np.abs(left) @ np.abs(right).T >= 2**52
    scores = np.where(may_lose_precision, 0, scores).astype(np.int64)
    for query, candidate in zip(*np.nonzero(may_lose_precision)):
        exact = queries[query].astype(object) @ candidates[candidate].astype(object)
        scores[query, candidate] = min(max(exact, _LONG.min), _LONG.max)
    return scores
