"""Detect benchmark contamination in training text using one FM-index per corpus shard.

Each task splits its documents into size-bounded shards and indexes their words. Every benchmark
window (word n-gram) is looked up by backward search, its matches are located, and overlapping or
adjacent matches are merged into spans. The corpus is never shuffled. Words are compared byte for
byte, so the result is exact.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z is lowercased.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    array_union,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pandas_udf,
    size,
    when,
)

from probewatch.llm.support.arrays import (
    SortedGroups,
    to_list_array,
    owners,
    segment_positions,
)
from probewatch.llm.support.fm_index import FmIndex
from probewatch.llm.support.frames import AliasedInput, iter_query_blocks
from probewatch.llm.support.words import (
    PIECE_BYTES,
    Words,
    slice_by_bytes,
    build_word_byte_table,
)
from probewatch.storage.scratch import RollingTable

_WORD_BYTES = build_word_byte_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_END_OF_SHARD, _END_OF_TEXT, _FIRST_WORD = range(3)

_SPAN_FIELDS = ("first_word", "words", "start", "end")
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>"


@dataclass(frozen=True)
class ContaminationRule:
    """Contamination thresholds and batch size limits for the search.

    Attributes:
        window_words: Sliding window (n-gram) size in words. A shorter benchmark item forms a
            single window, unless it has no words.
        min_share: Minimum fraction of matched words for a document to count as contaminated.
        shard_bytes: Maximum bytes of text per index. A larger document gets its own shard.
        block_bytes: Bytes of benchmark text per broadcast. A larger benchmark requires one
            pass over the corpus per block.
    """

    window_words: int = 13
    min_share: float = 0.05
    shard_bytes: int = PIECE_BYTES
    block_bytes: int = 8_000_000


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Annotate each row with the overlap between its full `text` and the benchmark's `text`.

    Adds these columns:

    - `n_words`: total word count.
    - `n_hit`: number of words covered by a matching window.
    - `spans`: merged matches, each with `first_word`, `words`, and the code point offsets `start`
      and `end` (exclusive).
    - `item_ids`: distinct ids of the matched benchmark items, sorted as strings.
    - `contaminated`: whether the row is contaminated according to `rule`.

    A null text has no words. Items with a null id count toward matches but are omitted from
    `item_ids`. Rows are evaluated independently, so duplicates are allowed. An empty benchmark
    flags no rows.
    """
    aliased = AliasedInput(documents, "text")
    df = aliased.rows.withColumns(
        {"spans": array().cast(_SPANS_TYPE), "item_ids": array().cast("array<string>")}
    )
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("binary"))
    items = items.dropna(subset="text")
    blocks = iter_query_blocks(
        items, lambda item: len(item.text) + 64, rule.block_bytes
    )
    df = _search_block(df, next(blocks, []), rule)
    checkpoint = RollingTable()
    for block in blocks:
        df = _search_block(checkpoint.save(df), block, rule)

    n_hit = aggregate(
        "spans", lit(0).cast("bigint"), lambda total, span: total + span["words"]
    )
    numerator, denominator = Fraction(str(rule.min_share)).as_integer_ratio()
    return aliased.restore(
        df,
        n_words=col("n_words"),
        n_hit=n_hit,
        spans=col("spans"),
        item_ids=array_sort("item_ids"),
        contaminated=(n_hit > 0) & (n_hit * denominator >= col("n_words") * numerator),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    aliased = AliasedInput(documents, "text")
    annotated_df = find_contamination(aliased.rows, benchmark, rule)
    return aliased.restore(annotated_df.where(~col("contaminated")))


def remove_spans(text_col: str = "text", spans_col: str = "spans") -> Column:
    """Remove the spans reported by `find_contamination` and return the remaining text."""

    @pandas_udf("string")
    def strip_spans(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        cleaned_texts = (
            text
            and "".join(
                text[a:b] for a, b in zip([0, *span_ends], [*span_starts, None])
            )
            for text, span_starts, span_ends in zip(texts, starts, ends)
        )
        return pd.Series(cleaned_texts, dtype=object)

    affected_text = when(size(spans_col) > 0, make_valid_utf8(text_col))
    return coalesce(
        strip_spans(affected_text, col(spans_col)["start"], col(spans_col)["end"]),
        text_col,
    )


def _search_block(
    df: DataFrame, items: Sequence[Row], rule: ContaminationRule
) -> DataFrame:
    """Set `n_words` and merge the matches for one benchmark block into `spans` and `item_ids`."""
    windows_bc = df.sparkSession.sparkContext.broadcast(
        _build_windows(items, rule.window_words)
    )

    @arrow_udf(
        f"struct<n_words: bigint, spans: {_SPANS_TYPE}, item_ids: array<string>>"
    )
    def search(texts: pa.Array, prev_spans: pa.Array) -> pa.Array:
        shards = slice_by_bytes(texts, rule.shard_bytes)
        return pa.concat_arrays(
            [_search_shard(texts[s], prev_spans[s], windows_bc) for s in shards]
        )

    matches = col("found")
    result_cols = {
        "n_words": matches["n_words"],
        "spans": matches["spans"],
        "item_ids": array_union("item_ids", matches["item_ids"]),
    }
    return (
        df.withColumn("found", search("text", "spans"))
        .withColumns(result_cols)
        .drop("found")
    )


def _build_windows(items: Sequence[Row], window_words: int) -> dict:
    """Tokenize benchmark items and build their sliding windows.

    Returns the items' `ids`, `vocabulary` and `words`, and each window's `item`, `end` and
    `length`.
    """
    words = Words(
        pa.array([item.text for item in items], pa.large_binary()), _WORD_BYTES
    )
    vocabulary, tokens = words.vocabulary()
    lengths = np.minimum(words.counts, window_words)
    window_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    item_idx = owners(window_counts)
    return {
        "ids": pa.array([item.item_id for item in items], pa.string()),
        "vocabulary": vocabulary,
        "words": tokens,
        "item": item_idx,
        "end": words.offsets[item_idx]
        + lengths[item_idx]
        + segment_positions(window_counts),
        "length": lengths[item_idx],
    }


def _search_shard(
    texts: pa.Array, prev_spans: pa.ListArray, windows_bc: Broadcast
) -> pa.StructArray:
    windows = windows_bc.value
    words = Words(texts, _WORD_BYTES)
    vocabulary, tokens = words.vocabulary()
    delimited_tokens = np.insert(tokens + _FIRST_WORD, words.offsets[1:], _END_OF_TEXT)
    index = FmIndex(np.append(delimited_tokens, _END_OF_SHARD))

    vocab_idx = pc.index_in(windows["vocabulary"], vocabulary).fill_null(-1).to_numpy()
    symbols = np.where(vocab_idx < 0, -1, vocab_idx + _FIRST_WORD).astype(np.int64)[
        windows["words"]
    ]
    low, high = index.search(symbols, windows["end"], windows["length"])
    matched_idx = np.flatnonzero(low < high)

    # Identical windows share an index range, so deduplicate them and locate each only once.
    ngrams = SortedGroups(
        [low[matched_idx], high[matched_idx], windows["length"][matched_idx]]
    )
    low, high, lengths = ngrams.keys()
    ngram_idx = owners(high - low)
    positions = index.locate(low[ngram_idx] + segment_positions(high - low))
    text_idx = (
        np.searchsorted(words.offsets + np.arange(len(texts) + 1), positions, "right")
        - 1
    )

    spans = _merge_spans(words, positions - text_idx, lengths[ngram_idx], prev_spans)
    text_ngrams = pd.DataFrame(
        {"phrase": ngram_idx, "text": text_idx}
    ).drop_duplicates()
    item_ngrams = pd.DataFrame(
        {"phrase": ngrams.of_rows(), "item": windows["item"][matched_idx]}
    )
    pairs = text_ngrams.merge(item_ngrams.drop_duplicates())
    text_idx, item_idx = SortedGroups(
        [pairs["text"].to_numpy(), pairs["item"].to_numpy()]
    ).keys()
    ids = windows["ids"].take(item_idx)
    ids_per_text = to_list_array(
        ids.drop_null(), text_idx[np.asarray(ids.is_valid())], len(texts)
    )
    return pa.StructArray.from_arrays(
        [words.counts, spans, ids_per_text], ["n_words", "spans", "item_ids"]
    )


def _merge_spans(
    words: Words, starts: np.ndarray, lengths: np.ndarray, prev_spans: pa.ListArray
) -> pa.ListArray:
    """Combine new matches with `prev_spans`, merging overlapping or adjacent spans per text."""
    flat_spans = prev_spans.flatten()
    text_offsets = np.repeat(words.offsets[:-1], prev_spans.value_lengths().to_numpy())
    starts = np.concatenate(
        [starts, text_offsets + flat_spans.field("first_word").to_numpy()]
    )
    lengths = np.concatenate([lengths, flat_spans.field("words").to_numpy()])

    order = np.argsort(starts)
    starts, max_ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    text_idx = words.text_of(starts)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    starts = starts[is_new_span]
    ends = max_ends[np.roll(is_new_span, -1)]
    text_idx = text_idx[is_new_span]

    columns = [
        starts - words.offsets[text_idx],
        ends - starts,
        *words.char_spans(starts, ends - 1),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(columns, _SPAN_FIELDS), text_idx, len(words.counts)
    )
