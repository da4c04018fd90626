"""Corpus-wide removal of near-duplicate lines using MinHash LSH.

Every distinct line gets a MinHash signature of its character shingles. Lines that match on a whole
LSH band become candidate pairs, candidates are verified by exact Jaccard similarity, and union-find
merges verified pairs into connected components. Only the first line of each component is retained.

Signatures use one-permutation hashing with optimal densification (Shrivastava, 2017), which hashes
each shingle once regardless of the signature length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    bit_xor,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    getbit,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from probewatch.llm.support.arrays import (
    HashedGroups,
    to_list_array,
    hash_rows,
    segment_offsets,
    sorted_distinct,
)
from probewatch.llm.support.frames import AliasedInput
from probewatch.llm.support.linking import ChunkSize, linked_components
from probewatch.llm.support.words import decode_texts, slice_by_bytes
from probewatch.operators.grouping import choose_task_count
from probewatch.operators.joins import skew_safe_join, union_all
from probewatch.storage.formats import parquet_options
from probewatch.storage.scratch import materialize, materialize_steps

# Maximum number of candidate line ids to broadcast. Larger sets use a shuffle join.
MAX_BROADCAST_NODES = 1_000_000

_DOCUMENT_FIELDS = ("no_id", "doc_id", "text_hash")
# Group only this many bands per pass to limit peak disk usage from shuffle files.
_BANDS_PER_PASS = 4
# Hash columns have too high a cardinality for Parquet dictionary encoding.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}
# Batch size limits for computing signatures, chosen to fit in the CPU cache.
_SIGNATURE_BYTES = 128_000
_SIGNATURE_LINES = 1_000
# Odd multipliers with well-mixed bits, for 64-bit and 32-bit polynomial hashes.
_WIDE_BASE = np.uint64(0x9E3779B97F4A7C15)
_NARROW_BASE = np.uint32(0x9E3779B1)
_EMPTY_BIN = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class LineDedupRule:
    """Similarity threshold and LSH parameters for line deduplication.

    Lines are lowercased and stripped of surrounding whitespace before comparison. Verification
    identifies shingles by hashes of more than 50 bits.

    Attributes:
        shingle_chars: Number of characters per shingle. A shorter line is a single shingle.
        threshold: Minimum Jaccard similarity of the shingle sets for two lines to be duplicates.
        bands: Number of LSH bands per signature.
        band_size: Number of MinHash values per band. With the defaults, a pair at the threshold
            shares a band with 99.9% probability, and the false negative rate at a similarity of
            0.9 is 1e-8.
    """

    shingle_chars: int = 5
    threshold: float = 0.8
    bands: int = 24
    band_size: int = 6

    def normalized(self, line: str) -> str:
        """Strip and lowercase a line. Pad short lines with newlines, which no line can contain."""
        return line.strip().lower().ljust(self.shingle_chars, "\n")


def dedup_lines(
    documents: DataFrame,
    rule: LineDedupRule = LineDedupRule(),
    chunk: ChunkSize = ChunkSize(),
) -> DataFrame:
    """Remove near-duplicate lines from `text`, keeping the first line of each connected component.

    Lines are split on line feeds and ordered by `doc_id` (nulls last), then by position. `n_lines`
    is the original line count, and `removed_lines` lists the 0-based positions of removed lines.
    Blank lines are always retained. Null text stays null and has no lines, and text with all its
    lines removed becomes empty. Rows with the same id and text are treated as one document and get
    the same result.
    """
    aliased = AliasedInput(documents, "doc_id", "text")
    document_key = struct(
        col("doc_id").isNull().alias("no_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    rows = aliased.rows.withColumn("document", document_key)
    retained = materialize_steps(
        documents.sparkSession, partial(_find_retained_positions, rows, rule, chunk)
    )

    empty_array = array().cast("array<int>")
    all_positions = transform("lines", lambda _, i: i)
    non_blank = array_compact(
        transform("lines", lambda line, i: when(_is_non_blank(line), i))
    )
    annotated = (
        skew_safe_join(rows, retained, ["document"], "left")
        .withColumn(
            "lines", coalesce(split("text", "\n"), array().cast("array<string>"))
        )
        .withColumn("removed", array_except(non_blank, coalesce("places", empty_array)))
    )
    remaining = transform(
        array_except(all_positions, "removed"), lambda i: col("lines")[i]
    )
    return aliased.restore(
        annotated,
        text=when(F.size("removed") > 0, array_join(remaining, "\n")).otherwise(
            col("text")
        ),
        n_lines=F.size("lines").cast("bigint"),
        removed_lines=col("removed"),
    )


def _is_non_blank(line: Column) -> Column:
    """Check for any non-whitespace character, testing the first character as a fast path."""
    return (F.ascii(line) > ord(" ")) | line.rlike(r"\S")


def _find_retained_positions(
    rows: DataFrame, rule: LineDedupRule, chunk: ChunkSize
) -> DataFrame:
    """Return, per `document`, the positions (`places`) of lines first in their component."""
    lines = materialize(
        rows.select("document", posexplode(split("text", "\n")).alias("place", "text"))
        .filter(_is_non_blank(col("text")))
        # Group by the hash first so the sort-based aggregate avoids comparing full lines.
        .groupBy(xxhash64("text"), "text")
        .agg(F.min(struct("document", "place")).alias("first"))
        .select(monotonically_increasing_id().alias("node"), "text", "first")
    )
    texts = lines.select("node", "text")
    components = linked_components(
        _find_lsh_buckets(texts, rule),
        partial(_filter_by_nodes, texts),
        partial(_ShingleComparison, rule=rule, threshold=Fraction(str(rule.threshold))),
        chunk,
    )
    roots = components.select(col("root").alias("node"), "root").distinct()
    members = materialize(
        lines.join(components.unionByName(roots), "node").select("root", "first")
    )
    representatives = members.groupBy("root").agg(F.min("first").alias("earliest"))
    duplicates = skew_safe_join(members, representatives, ["root"]).filter(
        "first != earliest"
    )
    return _subtract_positions(lines.select("first.*"), duplicates.select("first.*"))


def _subtract_positions(positions: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return `positions` minus `excluded` as a `places` array per `document`.

    `excluded` must be a subset of `positions`. Positions are aggregated as 64-bit bitmasks, which
    is much cheaper than collecting them individually.
    """
    position = col("place")
    start = col("start")
    bits = col("bits")
    bit = call_function("shiftleft", lit(1).cast("bigint"), position % 64)
    masks = (
        positions.unionByName(excluded)
        .select("document.*", "place")
        .groupBy(*_DOCUMENT_FIELDS, (position - position % 64).alias("start"))
        .agg(bit_xor(bit).alias("bits"))
    )
    mask_range = sequence(start, start + length(F.bin(bits)) - 1)
    remaining = F.filter(mask_range, lambda pos: getbit(bits, pos - start) == 1)
    return masks.groupBy(struct(*_DOCUMENT_FIELDS).alias("document")).agg(
        flatten(collect_list(remaining)).alias("places")
    )


def _filter_by_nodes(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    nodes = materialize(nodes)
    can_broadcast = nodes.count() <= MAX_BROADCAST_NODES
    return lines.join(broadcast(nodes) if can_broadcast else nodes, "node", "semi")


def _find_lsh_buckets(lines: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return (`bucket`, `node`) rows for band hashes shared by more than one line.

    A bucket is identified by its minimum node id, which collapses the many bands that two near
    duplicates share. Nearly all band hashes are unique, so they are shuffled once and only the
    collisions are joined. To avoid skew, only the minimum node per band hash in each batch is
    shuffled. The other nodes record the band in `repeats`, with that node as their `leader`.
    """
    band_cols = [f"band_{band}" for band in range(rule.bands)]
    n_lines = lines.count()
    default_parallelism = lines.sparkSession.sparkContext.defaultParallelism

    def hash_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        donors = _donor_bins(rule.bands * rule.band_size)
        for batch in batches:
            texts, nodes = batch["text"], np.repeat(
                batch["node"].to_numpy(), rule.bands
            )
            text_chunks = (
                decode_texts(texts[span]) for span in _iter_signature_slices(texts)
            )
            hashes = np.concatenate(
                [_band_hashes(chunk, rule, donors) for chunk in text_chunks]
            )
            hashes = hashes.view(np.int64)
            rows, leaders = _find_band_collisions(hashes, nodes)
            non_leader = leaders != nodes[rows]
            rows, leaders, is_repeat = (
                rows[non_leader],
                leaders[non_leader],
                np.zeros(len(hashes), bool),
            )
            is_repeat[rows] = True
            columns = (
                arr.reshape(-1, rule.bands).T.copy() for arr in (hashes, is_repeat)
            )
            bands = {
                name: pa.array(band, mask=mask)
                for name, band, mask in zip(band_cols, *columns)
            }
            repeats = pa.StructArray.from_arrays(
                [hashes[rows], leaders], ["band", "leader"]
            )
            repeats = to_list_array(repeats, rows // rule.bands, len(batch))
            yield pa.record_batch({"node": batch["node"], **bands, "repeats": repeats})

    def find_shared_bands(hashed: DataFrame, bands: Sequence[str]) -> DataFrame:
        n_partitions = (
            choose_task_count(lines.sparkSession, n_lines * len(bands))
            or default_parallelism
        )
        return materialize(
            hashed.unpivot("node", list(bands), "name", "band")
            .filter(col("band").isNotNull())
            .select("band", "node")
            .repartition(n_partitions, "band")
            .mapInArrow(_assign_buckets, "band bigint, bucket bigint, node bigint")
        )

    def build_buckets() -> DataFrame:
        schema = ", ".join(f"{name} bigint" for name in ("node", *band_cols))
        schema += ", repeats array<struct<band: bigint, leader: bigint>>"
        starts = range(0, rule.bands, _BANDS_PER_PASS)
        with parquet_options(_NO_DICTIONARY_OPTIONS):
            hashed = materialize(lines.mapInArrow(hash_bands, schema))
            cross_batch = union_all(
                find_shared_bands(hashed, band_cols[i : i + _BANDS_PER_PASS])
                for i in starts
            )
        buckets = cross_batch.filter("bucket = node").select("band", "bucket")
        repeats = hashed.select("node", inline("repeats"))
        within_batch = skew_safe_join(repeats, buckets, ["band"], "left").select(
            coalesce("bucket", "leader").alias("bucket"),
            explode(array("leader", "node")).alias("node"),
        )
        return cross_batch.drop("band").unionByName(within_batch).distinct()

    return materialize_steps(lines.sparkSession, build_buckets)


def _assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's rows that share a `band`, with the band's minimum `node` as `bucket`."""
    if buffered := list(batches):
        bands, nodes = (
            column.to_numpy() for column in pa.Table.from_batches(buffered).columns
        )
        rows, buckets = _find_band_collisions(bands, nodes)
        yield pa.record_batch(
            {"band": bands[rows], "bucket": buckets, "node": nodes[rows]}
        )


def _find_band_collisions(
    bands: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of rows sharing a band, and the minimum node of each row's band."""
    groups = HashedGroups([bands])
    is_shared = ~(groups.is_first & np.roll(groups.is_first, -1))
    rows = groups.order[is_shared]
    is_first = groups.is_first[is_shared]
    min_nodes = np.minimum.reduceat(nodes[rows], np.flatnonzero(is_first))
    sort_order = np.argsort(rows)
    return rows[sort_order], min_nodes[np.cumsum(is_first)[sort_order] - 1]


def _iter_signature_slices(texts: pa.Array) -> Iterator[slice]:
    for span in slice_by_bytes(texts, _SIGNATURE_BYTES):
        for start in range(span.start, span.stop, _SIGNATURE_LINES):
            yield slice(start, min(start + _SIGNATURE_LINES, span.stop))


def _donor_bins(n_bins: int) -> np.ndarray:
    """Return the donor per (attempt, bin): the bin itself, then all others in random order."""
    sort_keys = hash_rows([np.arange(n_bins * n_bins)]).reshape(n_bins, n_bins)
    np.fill_diagonal(sort_keys, 0)
    return np.argsort(sort_keys, axis=0)


def _band_hashes(
    lines: Sequence[str], rule: LineDedupRule, donors: np.ndarray
) -> np.ndarray:
    """Return the LSH band hashes as a flat array ordered by line, then by band."""
    bands = _minhash_signatures(lines, rule, donors).reshape(
        rule.bands, rule.band_size, len(lines)
    )
    hashes = np.repeat(hash_rows([np.arange(rule.bands)])[:, None], len(lines), axis=1)
    for i in range(rule.band_size):
        hashes += bands[:, i]
        hashes *= _WIDE_BASE
    return hashes.T.ravel()


def _shingle_hashes(
    lines: Sequence[str], width: int, base: np.unsignedinteger
) -> np.ndarray:
    """Hash the shingle at each character of the concatenated lines, using the dtype of `base`."""
    code_points = np.frombuffer(
        "".join([*lines, "\n" * (width - 1)]).encode("utf-32-le"), "<u4"
    )
    code_points = code_points.astype(base.dtype, copy=False)
    hashes = code_points[width - 1 :] * base
    for offset in range(width - 1):
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= base
    return hashes


def _minhash_signatures(
    lines: Sequence[str], rule: LineDedupRule, donors: np.ndarray
) -> np.ndarray:
    """Compute densified MinHash signatures: the minimum shingle hash per (bin, line).

    Short hashes are sufficient here because a collision can only add a candidate.
    """
    n_bins, width = len(donors), rule.shingle_chars
    lines = [rule.normalized(line) for line in lines]
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    hashes = _shingle_hashes(lines, width, _NARROW_BASE)
    hashes ^= hashes >> 15
    hashes *= _NARROW_BASE
    flat_indices = ((hashes >> 16) * n_bins >> 16) * len(lines)
    flat_indices += np.repeat(np.arange(len(lines), dtype=np.uint32), lengths)
    value_bits = 32 - n_bins.bit_length()
    hashes &= (1 << value_bits) - 1
    # Exclude shingles that cross a line boundary.
    hashes[segment_offsets(lengths)[1:, None] - np.arange(1, width)] = _EMPTY_BIN

    min_hashes = np.full(n_bins * len(lines), _EMPTY_BIN, np.uint32)
    np.minimum.at(min_hashes, flat_indices.astype(np.intp), hashes)
    return _densify_signatures(
        min_hashes.reshape(n_bins, len(lines)), donors, value_bits
    )


def _densify_signatures(
    min_hashes: np.ndarray, donors: np.ndarray, value_bits: int
) -> np.ndarray:
    """Fill each empty bin from its first non-empty donor bin.

    Storing the attempt number above the value bits reduces this to a minimum over all attempts.
    Attempts run in batches that double in size, each on the lines that still have an empty bin.
    """
    attempt_tags = np.arange(len(donors), dtype=np.uint32)[:, None, None] << value_bits
    dense, attempts = min_hashes.copy(), slice(1, 4)
    while len(pending := np.flatnonzero(dense.max(axis=0) == _EMPTY_BIN)):
        donor_values = min_hashes.take(pending, axis=1).take(donors[attempts], axis=0)
        donor_values |= attempt_tags[attempts]
        dense[:, pending] = np.minimum(
            dense.take(pending, axis=1), donor_values.min(axis=0)
        )
        attempts = slice(attempts.stop, 2 * attempts.stop + 2)
    return dense


def _shingle_bitsets(lines: Sequence[str], width: int) -> list[int]:
    """Encode each line's shingles as a bitset with one bit per distinct shingle in `lines`."""
    line_bits = len(lines).bit_length()
    hashes = _shingle_hashes(lines, width, _WIDE_BASE).view(np.int64) & (
        -1 << line_bits
    )
    bounds = enumerate(pairwise(accumulate(map(len, lines), initial=0)))
    packed = [
        hashes[start : end - width + 1] | line_id for line_id, (start, end) in bounds
    ]
    packed = sorted_distinct(np.concatenate(packed))
    shingle = packed >> line_bits
    line_id = packed & ((1 << line_bits) - 1)
    bit = segment_offsets(shingle[1:] != shingle[:-1])
    bitsets = np.zeros((len(lines), int(bit[-1]) // 64 + 1), "<i8")
    np.add.at(bitsets.ravel(), line_id * bitsets.shape[1] + (bit >> 6), 1 << (bit & 63))
    return [int.from_bytes(row.tobytes(), "little") for row in bitsets]


class _ShingleComparison:
    """Compares lines by the exact Jaccard similarity of their full shingle sets."""

    def __init__(
        self, texts: Sequence[bytes], rule: LineDedupRule, threshold: Fraction
    ) -> None:
        self._part, self._whole = threshold.as_integer_ratio()
        lines = [rule.normalized(text.decode(errors="replace")) for text in texts]
        self._sets = _shingle_bitsets(lines, rule.shingle_chars)
        self._sizes = [shingles.bit_count() for shingles in self._sets]

    def candidates(self, item: int, before: int) -> list[int]:
        size = self._sizes[item]
        min_size = size * self._part // self._whole
        max_size = size * self._whole // self._part
        return [
            other
            for other in range(before)
            if min_size <= self._sizes[other] <= max_size
        ]

    def verify(self, item: int, other: int) -> bool:
        n_shared = (self._sets[item] & self._sets[other]).bit_count()
        union_size = self._sizes[item] + self._sizes[other] - n_shared
        return n_shared * self._whole >= union_size * self._part
