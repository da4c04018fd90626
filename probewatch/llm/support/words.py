"""Tokenize Arrow text columns without creating a Python object per word."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from probewatch.llm.support.arrays import hash_rows, segment_offsets, segment_positions

# Bytes of text a task processes at a time, to bound its memory. Individual texts are never split.
PIECE_BYTES = 3_000_000

_SPACE = ord(" ")


def build_word_byte_table(pattern: bytes) -> bytes:
    """Build a translation table that lowercases A-Z, then maps non-`pattern` bytes to spaces."""
    lowercased = (bytes([value]).lower() for value in range(256))
    return b"".join(
        byte if re.fullmatch(pattern, byte) else b" " for byte in lowercased
    )


NON_WHITESPACE_BYTES = build_word_byte_table(rb"[^\x20\x09-\x0D]")


def slice_by_bytes(texts: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with at most `max_bytes` of text, or a single oversized text."""
    offsets = segment_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    target_bytes = offsets[-1] / np.ceil(max(offsets[-1], 1) / max_bytes)
    start = 0
    while start < len(texts):
        max_stop = np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        target_stop = np.searchsorted(offsets, offsets[start] + target_bytes)
        stop = max(start + 1, int(min(max_stop, target_stop)))
        yield slice(start, stop)
        start = stop


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode non-null Arrow texts to Python strings, replacing invalid UTF-8."""
    raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in raw]


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of `text` as a uint64 array."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)


class Words:
    """A text column tokenized into words. Nulls are treated as empty strings.

    Attributes:
        offsets: The index of each text's first word, followed by the total word count.
        counts: The number of words in each text.
    """

    def __init__(
        self, texts: pa.Array, byte_table: bytes = NON_WHITESPACE_BYTES
    ) -> None:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data = texts.buffers()
        byte_offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        self._raw = (
            data[byte_offsets[0] : byte_offsets[-1]].to_pybytes() if data else b""
        )
        self._edges = byte_offsets - byte_offsets[0]
        # The padding lets `fingerprints` read eight bytes from the start of any word.
        self._bytes = np.frombuffer(
            self._raw.translate(byte_table) + b" " * 8, np.uint8
        )

        in_word = self._bytes != _SPACE
        continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1]])
        continues_word[self._edges] = False
        self._starts = np.flatnonzero(in_word & ~continues_word)
        self._ends = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self._starts, self._edges)
        self.counts = np.diff(self.offsets)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words and each word's index into them."""
        offsets = segment_offsets(self._ends - self._starts)
        word_bytes = self._bytes.tobytes().translate(None, b" ")
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
        words = pa.Array.from_buffers(pa.large_binary(), len(self._starts), buffers)
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    def fingerprints(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its eight-byte chunks."""
        lengths = self._ends - self._starts
        uint64_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            unused_bits = (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
            return hash_rows([uint64_view[starts] << unused_bits, remaining])

        hashes = hash_chunks(self._starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        index = np.repeat(long_words, extra_chunks)
        offset = 8 * segment_positions(extra_chunks) + 8
        np.add.at(
            hashes,
            index,
            hash_chunks(self._starts[index] + offset, lengths[index] - offset),
        )
        return hashes

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given words."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def char_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the [start, end) code point offsets of words `first` to `last` in their text."""
        continuation_bytes = np.flatnonzero(
            np.frombuffer(self._raw, np.uint8) & 0xC0 == 0x80
        )

        def to_char_offset(byte_offset: np.ndarray) -> np.ndarray:
            return byte_offset - np.searchsorted(continuation_bytes, byte_offset)

        base = to_char_offset(self._edges[self.text_of(first)])
        return (
            to_char_offset(self._starts[first]) - base,
            to_char_offset(self._ends[last]) - base,
        )
