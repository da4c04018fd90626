"""Vectorised NumPy helpers used inside Spark tasks."""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa

Columns = Sequence[np.ndarray]

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Block size, in rows, at which intermediate arrays fit in the CPU cache.
_CACHED_ROWS = 16_384


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    mixed = values >> 30
    mixed ^= values
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_rows(columns: Columns) -> np.ndarray:
    """Return an unsigned 64-bit hash for each row of the given integer columns."""
    hashes = np.full(len(columns[0]), _GOLDEN_RATIO_64)
    for start in range(0, len(hashes), _CACHED_ROWS):
        block = slice(start, start + _CACHED_ROWS)
        for column in columns:
            hashes[block] = mix64(hashes[block] + column[block].astype(np.uint64))
    return hashes


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is faster than `np.unique` here."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:].compress(values[1:] != values[:-1])])


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the values common to two `sorted_distinct` results. `right` must not be empty."""
    return int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    offsets = np.empty(len(lengths) + 1, np.int64)
    offsets[0], offsets[1:] = 0, lengths
    return np.cumsum(offsets, out=offsets)


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given the lengths of consecutive segments."""
    offsets = segment_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_list_array(
    values: pa.Array, list_ids: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Build `num_lists` lists, with `values[i]` in list `list_ids[i]`. The IDs must be sorted."""
    offsets = np.searchsorted(list_ids, np.arange(num_lists + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def pack_vectors(values: np.ndarray, lengths: Sequence[int]) -> pa.BinaryArray:
    """Pack consecutive segments into binary values, which Spark copies in bulk, not per element."""
    offsets = pa.array(segment_offsets(lengths) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def unpack_vectors(vectors: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and lengths that were passed to `pack_vectors`."""
    vectors = vectors.cast(pa.large_binary())
    itemsize = np.dtype(dtype).itemsize
    _, offset_buffer, data = vectors.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(vectors) + 1, 8 * vectors.offset
    )
    return (
        np.frombuffer(data[offsets[0] : offsets[-1]], dtype),
        np.diff(offsets) // itemsize,
    )


class _Grouping:
    """Rows grouped by their key columns.

    Attributes:
        order: Row indices, ordered by group and ascending within each group.
        is_first: Whether each row of `order` is the first of its group.
        starts: The start offset of each group in `order`.
    """

    def __init__(self, keys: Columns, order: np.ndarray, sorted_keys: Columns) -> None:
        self._keys, self.order = keys, order
        self.is_first = np.ones(len(order), bool)
        self.is_first[1:] = reduce(
            or_, (column[1:] != column[:-1] for column in sorted_keys)
        )
        self.starts = np.flatnonzero(self.is_first)

    def keys(self) -> list[np.ndarray]:
        """Return the key of each group."""
        first_rows = self.order[self.starts]
        return [column.take(first_rows) for column in self._keys]

    def sizes(self) -> np.ndarray:
        """Return the number of rows in each group."""
        return np.diff(self.starts, append=len(self.order))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-row `values` within each group."""
        ordered_values = values.take(self.order)
        if values.dtype.kind == "f":
            return np.add.reduceat(ordered_values, self.starts)
        # For integers, differencing prefix sums is exact, and faster for small groups.
        prefix_sums = segment_offsets(ordered_values)
        return np.diff(prefix_sums.take(self.starts), append=prefix_sums[-1])

    def of_rows(self) -> np.ndarray:
        """Return the group index of each row."""
        group_ids = np.empty_like(self.order)
        group_ids[self.order] = np.cumsum(self.is_first) - 1
        return group_ids


class SortedGroups(_Grouping):
    """Groups in ascending key order.

    Keys must be non-negative integers. The bit width of any one key column plus that of the row
    count must not exceed 64.
    """

    def __init__(self, keys: Columns) -> None:
        row_bits = len(keys[0]).bit_length()
        lowest_digit, *higher_digits = digits = list(_radix_digits(keys, 64 - row_bits))
        order = _packed_argsort(lowest_digit, row_bits)
        for digit in higher_digits:
            order = order.take(_packed_argsort(digit.take(order), row_bits))
        super().__init__(keys, order, [digit.take(order) for digit in digits])


class HashedGroups(_Grouping):
    """Groups of arbitrary integer keys, identified and ordered by their 64-bit `hashes`."""

    def __init__(self, keys: Columns) -> None:
        hashes = hash_rows(keys)
        row_bits = len(keys[0]).bit_length()
        order = _packed_argsort(hashes >> row_bits, row_bits)
        hashes = hashes.take(order)
        if (hashes[1:] < hashes[:-1]).any():
            full_hash_order = np.argsort(hashes, kind="stable")
            order = order[full_hash_order]
            hashes = hashes[full_hash_order]
        super().__init__(keys, order, [hashes])
        self.hashes = hashes.take(self.starts)


def _packed_argsort(values: np.ndarray, row_bits: int) -> np.ndarray:
    """Argsort by packing row indices into the low bits, three times as fast as an indirect sort."""
    packed = values << row_bits
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= (1 << row_bits) - 1
    return packed.view(np.int64)


def _radix_digits(keys: Columns, max_bits: int) -> Iterator[np.ndarray]:
    """Pack the key columns into digits of at most `max_bits` bits, least significant first."""
    digit, used_bits = 0, 0
    for column in reversed(keys):
        width = int(column.max(initial=0)).bit_length()
        if width > max_bits:
            raise OverflowError(
                f"cannot group {len(column)} rows by a key of {width} bits"
            )
        if used_bits + width > max_bits:
            yield digit
            digit, used_bits = 0, 0
        digit = digit | (column.view(np.uint64) << used_bits)
        used_bits = used_bits + width
    yield digit
