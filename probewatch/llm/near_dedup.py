"""Near-duplicate document detection using bottom-k MinHash sketches of word shingles.

A sketch holds the k smallest values of one hash function over a text's shingles. An inverted index
groups texts that share a sketch value. The k smallest values across two sketches are a sample of
the union of their shingle sets, so the fraction present in both estimates their Jaccard similarity.
Pairs with a high enough estimate are verified against their full shingle sets.

A pair that passes the estimate shares many values, so prefix filtering omits each text from as many
of its longest posting lists as possible without missing such a pair. This prevents boilerplate from
generating candidates.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
)

from probewatch.llm.support.arrays import (
    intersection_size,
    hash_rows,
    segment_offsets,
    sorted_distinct,
)
from probewatch.llm.support.frames import AliasedInput, content_digest, or_empty
from probewatch.llm.support.linking import ChunkSize, linked_components
from probewatch.llm.support.words import Words, slice_by_bytes
from probewatch.operators.joins import skew_safe_join
from probewatch.storage.scratch import materialize, materialize_steps


@dataclass(frozen=True)
class NearDuplicateRule:
    """When two texts are near duplicates, and how surely they are found.

    Words lie between ASCII white space and have A-Z lower-cased. Shingles are told apart by 64-bit
    hashes.

    Attributes:
        shingle_words: The words per shingle. A text of fewer words is one shingle.
        threshold: The lowest Jaccard similarity of the shingle sets that links two texts.
        sketch_size: The k of the bottom-k sketches.
        miss_chance: The chance, at most, that the estimate rejects a pair at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_chance: float = 1e-9

    def min_shared(self) -> int:
        """Return the minimum overlap required in a full union sketch, as a binomial quantile."""
        k, p = self.sketch_size, self.threshold
        cdf = accumulate(math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        return max(1, sum(probability <= self.miss_chance for probability in cdf))


def find_near_duplicates(
    documents: DataFrame,
    rule: NearDuplicateRule = NearDuplicateRule(),
    chunk: ChunkSize = ChunkSize(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if it
    equals the row's id. Text that is null or has no words has no shingles and matches nothing. Each
    row is compared by its own text, even when ids are duplicated, and duplicate rows each get the
    same result. Null ids sort last. Columns other than `doc_id` and `text` are ignored.
    """
    component_id = col("keeper.doc_id")
    return _with_representatives(documents, rule, chunk).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    rule: NearDuplicateRule = NearDuplicateRule(),
    chunk: ChunkSize = ChunkSize(),
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of `find_near_duplicates`."""
    representatives = (
        _with_representatives(documents, rule, chunk)
        .select(col("keeper").alias("key"))
        .distinct()
    )
    aliased = AliasedInput(documents, "doc_id", "text")
    rows = aliased.rows.withColumn("digest", _text_digest()).drop("text")
    # Deduplicate and join on the same key to share one shuffle, with duplicates merged map-side.
    deduplicated = rows.withColumn("key", _row_key()).dropDuplicates(["key"])
    return aliased.restore(deduplicated.join(representatives, "key", "semi"))


def _text_digest() -> Column:
    return content_digest(or_empty("text"))


def _row_key() -> Column:
    """Build a key that identifies a row by id and text digest, and sorts by id with nulls last."""
    return struct(col("doc_id").isNull().alias("no_id"), "doc_id", "digest")


def _with_representatives(
    documents: DataFrame, rule: NearDuplicateRule, chunk: ChunkSize
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `keeper` (its component's minimum row key)."""
    texts = documents.select("doc_id", "text", _text_digest().alias("digest"))

    def assign_representatives() -> DataFrame:
        sketched = texts.select(
            "doc_id", "digest", _compute_sketch("text", rule).alias("of_text")
        )
        row_id = monotonically_increasing_id().alias("row")
        rows = materialize(sketched.select("doc_id", "digest", "of_text.*", row_id))
        # Collapse exact duplicates into a single node before any comparison.
        non_empty = rows.filter("n_shingles > 0")
        nodes = materialize(non_empty.groupBy("digest").agg(F.min("row").alias("node")))
        sketches = rows.select(col("row").alias("node"), "sketch").join(
            nodes, "node", "semi"
        )

        def get_texts(node_ids: DataFrame) -> DataFrame:
            unique_texts = texts.select("digest", "text").dropDuplicates(["digest"])
            return unique_texts.join(
                nodes.join(node_ids, "node", "semi"), "digest"
            ).drop("digest")

        postings = _build_inverted_index(sketches, rule)
        make_comparison = partial(
            _SketchComparison, rule=rule, min_shared=rule.min_shared()
        )
        components = linked_components(postings, get_texts, make_comparison, chunk)
        members = skew_safe_join(
            rows, nodes.join(components, "node", "left"), ["digest"], "left"
        )
        members = members.withColumn("root", coalesce("root", "node", "row"))
        representatives = members.groupBy("root").agg(F.min(_row_key()).alias("keeper"))
        return skew_safe_join(members, representatives, ["root"]).select(
            "doc_id", "n_shingles", "keeper"
        )

    return materialize_steps(documents.sparkSession, assign_representatives)


def _build_inverted_index(sketches: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Build a prefix-filtered inverted index from sketch value (`bucket`) to `node`.

    Any pair that passes the estimate shares at least `min_overlap` values. The rarest of them
    cannot be among the `min_overlap - 1` most frequent values of either text, so those can be
    omitted and the pair still shares a bucket.
    """
    min_overlap = ceil(size("sketch") * rule.min_shared() / rule.sketch_size).cast(
        "int"
    )
    postings = sketches.select(
        "node", min_overlap.alias("needed"), explode("sketch").alias("bucket")
    )
    shared_buckets = postings.groupBy("bucket").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "bucket")
    return (
        skew_safe_join(postings, shared_buckets, ["bucket"])
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") >= col("needed"))
        .select("bucket", "node")
    )


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    for span in slice_by_bytes(texts):
        words = Words(texts[span])
        # Zero padding after each text separates the texts and completes the shingle of a short one.
        padded = np.insert(
            words.fingerprints(), np.repeat(words.offsets[1:], width - 1), 0
        )
        n_windows = len(padded) - width + 1
        hashes = hash_rows([padded[i : i + n_windows] for i in range(width)]).view(
            np.int64
        )
        starts = segment_offsets(words.counts + width - 1)
        for start, length in zip(starts.tolist(), words.counts.tolist()):
            yield sorted_distinct(
                hashes[start : start + max(length - width + 1, min(length, 1))]
            )


def _compute_sketch(text_col: str, rule: NearDuplicateRule) -> Column:
    @arrow_udf("struct<n_shingles: bigint, sketch: array<bigint>>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, sketches = [], []
        for shingles in _shingle_sets(texts, rule.shingle_words):
            sizes.append(len(shingles))
            sketches.append(shingles[: rule.sketch_size].copy())
        columns = pa.array(sizes, pa.int64()), pa.array(sketches, pa.list_(pa.int64()))
        return pa.StructArray.from_arrays(columns, ["n_shingles", "sketch"])

    return sketch(text_col)


class _SketchComparison:
    """Filters pairs by their union sketch's Jaccard estimate and verifies them on the full sets."""

    def __init__(
        self, texts: Sequence[bytes], rule: NearDuplicateRule, min_shared: int
    ) -> None:
        self._k = rule.sketch_size
        self._min_shared = min_shared
        self._threshold = Fraction(str(rule.threshold))
        self._sets = list(
            _shingle_sets(pa.array(texts, pa.large_binary()), rule.shingle_words)
        )
        self._sizes = np.array([min(len(shingles), self._k) for shingles in self._sets])
        self._filled = np.arange(self._k) < self._sizes[:, None]
        self._sketches = np.zeros(self._filled.shape, np.int64)
        self._sketches[self._filled] = np.concatenate(
            [shingles[: self._k] for shingles in self._sets]
        )

    def candidates(self, item: int, before: int) -> list[int]:
        sketch = self._sets[item][: self._k]
        others = self._sketches[:before]
        insertion_points = np.searchsorted(sketch, others)
        is_shared = (
            sketch.take(insertion_points, mode="clip") == others
        ) & self._filled[:before]
        cumulative_shared = is_shared.cumsum(axis=1)
        union_rank = np.arange(self._k) + insertion_points - (cumulative_shared - 1)
        n_shared = (is_shared & (union_rank < self._k)).sum(axis=1)
        union_size = np.minimum(
            len(sketch) + self._sizes[:before] - cumulative_shared[:, -1], self._k
        )
        passed = np.flatnonzero(n_shared * self._k >= self._min_shared * union_size)
        return passed[np.argsort(-n_shared[passed] / union_size[passed])].tolist()

    def verify(self, item: int, other: int) -> bool:
        n_shared = intersection_size(self._sets[item], self._sets[other])
        union_size = len(self._sets[item]) + len(self._sets[other]) - n_shared
        return (
            n_shared * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )
