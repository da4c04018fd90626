"""An FM-index over integer symbols (Ferragina and Manzini, 2000) with vectorised queries."""

import numpy as np

from probewatch.llm.support.arrays import SortedGroups, segment_offsets


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = segment_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        low_mask = (1 << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & low_mask
        )


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit, in the wavelet matrix layout.

    Each level stably partitions the symbols by one bit, zeros first. Following a position through
    all levels therefore ends in its symbol's run, at an offset equal to its rank.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        symbols = symbols.astype(np.min_scalar_type(alphabet_size))
        self._levels = []
        for level in range((alphabet_size - 1).bit_length()):
            is_one = symbols & (1 << level) != 0
            self._levels.append(_RankBitVector(is_one))
            symbols = np.concatenate(
                [symbols.compress(~is_one), symbols.compress(is_one)]
            )
        run_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._run_start = np.zeros(alphabet_size, np.int64)
        self._run_start[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for level, bits in enumerate(self._levels):
            positions = self._descend(bits, positions, symbols & (1 << level) != 0)
        return positions - self._run_start[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros_like(positions)
        for level, bits in enumerate(self._levels):
            is_one = bits.at(positions)
            symbols[is_one] |= 1 << level
            positions = self._descend(bits, positions, is_one)
        return symbols, positions - self._run_start[symbols]

    @staticmethod
    def _descend(
        bits: _RankBitVector, positions: np.ndarray, is_one: np.ndarray
    ) -> np.ndarray:
        ones_before = bits.rank(positions)
        return np.where(is_one, bits.zeros + ones_before, positions - ones_before)


class FmIndex:
    """The Burrows-Wheeler transform of a text in a wavelet tree, with a sampled suffix array.

    The text must end with a unique sentinel 0 and contain every symbol up to its maximum.
    """

    def __init__(self, text: np.ndarray, sample_every: int = 16) -> None:
        suffixes = suffix_array(text)
        counts = np.bincount(text)
        self._smaller = segment_offsets(counts)
        self._preceding = WaveletTree(text[suffixes - 1], len(counts))
        is_sampled = suffixes % sample_every == 0
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each pattern's suffix array range as rows `low` and `high`, by backward search.

        Pattern `i` is the `lengths[i]` symbols before `symbols[ends[i]]`.
        Negative values denote symbols that are absent from the text.
        """
        last_symbol = symbols[ends - 1]
        ranges = np.where(
            last_symbol < 0, 0, self._smaller[[last_symbol, last_symbol + 1]]
        )
        active = np.arange(len(ends))
        for matched in range(1, lengths.max(initial=0)):
            active = active[
                (ranges[0, active] < ranges[1, active]) & (lengths[active] > matched)
            ]
            if not len(active):
                break
            symbol = symbols[ends[active] - 1 - matched]
            clamped = np.maximum(symbol, 0)
            narrowed = self._smaller[clamped] + self._preceding.rank(
                clamped, ranges[:, active]
            )
            ranges[:, active] = np.where(symbol < 0, 0, narrowed)
        return ranges

    def locate(self, indices: np.ndarray) -> np.ndarray:
        """Convert suffix array indices to text positions by LF-mapping back to a sampled suffix."""
        positions = np.empty_like(indices)
        pending = np.arange(len(indices))
        steps = 0
        while len(pending):
            found = self._sampled.at(indices)
            positions[pending[found]] = (
                self._samples[self._sampled.rank(indices[found])] + steps
            )
            symbols, ranks = self._preceding.access(indices[~found])
            indices = self._smaller[symbols] + ranks
            pending = pending[~found]
            steps = steps + 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    suffixes, rank = np.arange(len(text)), text.copy()
    unresolved = np.arange(len(text))
    prefix_length = 1
    while len(unresolved):
        tied = suffixes[unresolved]
        groups = SortedGroups(
            [rank[tied], rank.take(tied + prefix_length, mode="clip")]
        )
        suffixes[unresolved] = tied = tied[groups.order]
        rank[tied] = np.maximum.accumulate(unresolved * groups.is_first)
        is_singleton = groups.is_first & np.append(groups.is_first[1:], True)
        unresolved = unresolved.compress(~is_singleton)
        prefix_length = 2 * prefix_length
    return suffixes
