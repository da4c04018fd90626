"""Text scoring with a Katz backoff language model (Katz, 1987).

The probability of an observed n-gram is its Good-Turing discounted count divided by the count of
its context. An unseen n-gram backs off to the probability of the next lower order, multiplied by a
backoff weight that normalizes its context's probabilities to sum to exactly one. The probability
mass freed by discounting unigrams is assigned to unknown words.

The n-grams and their contexts grow with the corpus, so they are stored as Parquet tables with one
row each. Words are first encoded as integer IDs to keep those rows narrow. N-grams are then counted
together with their suffixes and contexts (`support/ngrams.py`), so one shuffle both fits every
order and scores the tokens. Only contexts that end in a hot word need a second shuffle, which
aggregates them and scores the tokens that back off from them. Large shuffles run in sequential
parts, so only one part uses disk at a time.

Texts are tokenized on ASCII whitespace, with A-Z lowercased. Each text gets one end token, which
also serves as the context of its first word. Words are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    get,
    inline,
    least,
    lit,
    log10,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from probewatch.functions.flags import is_true
from probewatch.llm.support.arrays import (
    Columns,
    SortedGroups,
    to_list_array,
    pack_vectors,
    unpack_vectors,
    segment_offsets,
    owners,
)
from probewatch.llm.support.ngrams import (
    START_PADDING_ID,
    Arrays,
    HotCounts,
    Layout,
    NgramGroup,
    Tables,
    count_groups,
    dictionary,
    regroup_by_context,
    sum_regrouped_scores,
    unpack_regrouped_rows,
    map_groups,
    sum_per_text,
    token_rows,
    word_columns,
    get_word_arrays,
)
from probewatch.llm.support.words import Words, slice_by_bytes
from probewatch.operators.joins import skew_safe_join, union_all
from probewatch.operators.series import number_rows
from probewatch.operators.sieve import may_match
from probewatch.storage.formats import parquet_options
from probewatch.storage.scratch import (
    materialize,
    materialize_steps,
    make_materializer,
    scratch_scope,
)
from probewatch.storage.store import Commit, Snapshot, Store

_END_FINGERPRINT = 0
_BASE_PSEUDO_COUNT = 0.1

# Absolute discount applied when the Good-Turing estimate is invalid, e.g. on small datasets.
_FALLBACK_DISCOUNT = 0.5
# Subtracted from counts above `max_discounted`, so every context reserves mass for unseen words.
_RESERVED_MASS = 0.1

# In-vocabulary word IDs start at 1.
_UNKNOWN_WORD = 0

# Up to this many text chunks share one dictionary encoding, which reduces vocabulary lookups.
_PIECES_PER_BLOCK = 4

# A task holds several off-heap copies of each Arrow batch, so batches are kept small.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_TEXT_BATCH, _TOKEN_BATCH = "16m", "6m"

# Word ID cardinality is too high for Parquet dictionary encoding. Sorted IDs suit delta encoding.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}
_DELTA_ENCODING_OPTIONS = {"parquet.writer.version": "v2"}

_SUM_COLUMNS = "total", "kept", "kept_lower"


@dataclass(frozen=True)
class KatzSettings:
    """Model hyperparameters and task sizing options.

    Attributes:
        order: Maximum n-gram length.
        max_discounted: Highest count that gets the Good-Turing discount.
        keep_singletons: Whether to store n-grams of three or more words that occur only once. If
            false, they are counted and then discounted to zero, which moves their probability
            mass to the backoff and gives a smaller but coarser model.
        block_bytes: Bytes of text that a task tokenizes at a time.
        part_tokens: Target number of tokens per shuffle part, subject to `max_parts`.
        max_parts: Maximum number of shuffle parts. More parts lower peak disk usage but need more
            passes over the tokens.
        group_tokens: Approximate number of tokens a task counts at a time, which bounds its memory.
    """

    order: int = 3
    max_discounted: int = 5
    keep_singletons: bool = True
    block_bytes: int = 6_000_000
    part_tokens: int = 4_000_000
    max_parts: int = 8
    group_tokens: int = 500_000

    def min_count(self, order: int) -> int:
        """Return the minimum count for an n-gram of this order to be stored."""
        return 1 if self.keep_singletons or order < 3 else 2

    def parts(self, n_tokens: int) -> int:
        """Return the number of shuffle parts for `n_tokens` tokens."""
        return min(self.max_parts, n_tokens // self.part_tokens + 1)


@dataclass(frozen=True)
class ModelStatistics:
    """Model-level statistics stored outside the tables.

    Attributes:
        tokens: Number of training tokens.
        distinct_tokens: Vocabulary size.
        discounted: Per order, the discounted value of each count from 0 to `max_discounted`.
        unknown: Probability of an out-of-vocabulary word.
    """

    tokens: int
    distinct_tokens: int
    discounted: list[list[float]]
    unknown: float


class KatzModel:
    """A Katz backoff model loaded from a directory written by `fit_and_score`.

    The `ngrams_<n>` table holds the word IDs `word_1` to `word_<n>` and their `count`; `ngrams_1`
    also holds each word's `hash`. `contexts_<n>` holds, per context, the `total` count of its
    continuations and the summed discounted counts of the stored ones: `kept` at this order and
    `kept_lower` one order lower. These determine the context's backoff weight.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._tables = Store(spark, path).snapshot()
        self.settings = KatzSettings(**self._tables.state["settings"])
        self.statistics = ModelStatistics(**self._tables.state["statistics"])

    def ngrams(self, order: int) -> DataFrame:
        """Return the n-grams with their `count` and the last word's conditional `probability`."""
        df = self._tables.read(f"ngrams_{order}")
        if order > 2:
            discounted = _kept(col("count"), self.statistics.discounted[order - 1])
            contexts = self._tables.read(f"contexts_{order}")
            df = skew_safe_join(df, contexts, word_columns(order - 1))
            df = df.withColumn("probability", discounted / col("total"))
        return df.select(*word_columns(order), "count", "probability")

    def score(self, documents: DataFrame) -> DataFrame:
        """Score documents with this model. See `fit_and_score` for the output columns."""
        order = self.settings.order
        read = self._tables.read

        def compute_scores() -> DataFrame:
            blocks = _tokenize_blocks(documents, lit(False), self.settings.block_bytes)
            texts = materialize(_encode_texts(blocks, self._tables, self.statistics))
            scores = _score_unigrams(texts, self._tables, self.statistics)
            if order == 1:
                return scores
            ngrams = {n: read(f"ngrams_{n}") for n in range(2, order + 1)}
            contexts = {n: read(f"contexts_{n}") for n in ngrams}
            tokens = token_rows(texts, order, _word_id_dtype(self.statistics))
            tokens = materialize(_join_ngram_counts(tokens, ngrams))
            terms, backoff_tokens = _compute_score_terms(
                tokens, self._tables, self.settings
            )
            n_parts = self.settings.parts(backoff_tokens.count())
            backoff_terms = (
                self._backed_off(backoff_tokens, contexts, part, n_parts)
                for part in range(n_parts)
            )
            return _with_summed_scores(
                scores, [terms, *map(materialize, backoff_terms)]
            )

        return materialize_steps(documents.sparkSession, compute_scores).drop("number")

    def _backed_off(
        self,
        tokens: DataFrame,
        tables: Mapping[int, DataFrame],
        part: int,
        n_parts: int,
    ) -> DataFrame:
        """Score one part of the tokens that need backoff, summing `score` by text `number`."""
        statistics = self.statistics
        order = self.settings.order
        part_tokens = tokens = _part(tokens, order, part, n_parts)
        total = lit(max(statistics.tokens, 1))
        count = col("count_1")
        probability = when(count > 0, _kept(count, statistics.discounted[0]) / total)
        probability = probability.otherwise(statistics.unknown)
        for n in range(2, order + 1):
            join_keys = word_columns(order)[-n:-1]
            count = col(f"count_{n}")
            contexts = (
                _part(tables[n], n, part, n_parts)
                .select(*word_columns(n - 1), struct(*_SUM_COLUMNS))
                .toDF(*join_keys, f"context_{n}")
            )
            contexts = may_match(contexts, part_tokens, join_keys)
            tokens = skew_safe_join(tokens, contexts, join_keys, "left")
            sums = col(f"context_{n}")
            weight = (1 - sums["kept"] / sums["total"]) / (
                1 - sums["kept_lower"] / total
            )
            total = sums["total"]
            backoff_prob = coalesce(weight, lit(1)) * probability
            ngram_prob = _kept(count, statistics.discounted[n - 1]) / total
            probability = when(
                count >= self.settings.min_count(n), ngram_prob
            ).otherwise(backoff_prob)
        # The other score terms already divide every token by the total of its longest context.
        score = log10(probability * coalesce(total, lit(1)))
        return tokens.groupBy("number").agg(F.sum(score).alias("score"))


def fit_and_score(
    documents: DataFrame,
    is_training: Column,
    path: str,
    settings: KatzSettings = KatzSettings(),
) -> tuple[KatzModel, DataFrame]:
    """Fit a model on the documents where `is_training` is true, save it and score all documents.

    The scores have one row per input row: `doc_id`, `learned_from`, `n_tokens`, `n_known` (tokens
    seen in training), `score` (the log10 probability of the whole text) and `base_score` (the same
    under a unigram baseline with add-0.1 smoothing). Other input columns are ignored.

    A null text is treated as empty, so it has only its end token. A null `is_training` is treated
    as false, null IDs are preserved, and rows are not deduplicated. With no training data, all
    scores are 0.
    """
    spark = documents.sparkSession

    def run_pipeline() -> DataFrame:
        with Store(spark, path).commit() as commit:
            commit.clear()
            scores, terms = _fit(commit, documents, is_training, settings)
        return _with_summed_scores(scores, terms) if terms else scores

    with _limit_arrow_batch_size(spark, _TOKEN_BATCH), parquet_options(
        _NO_DICTIONARY_OPTIONS
    ):
        scores = materialize_steps(spark, run_pipeline).drop("number")
    return KatzModel(spark, path), scores


def good_turing_counts(frequencies: Sequence[int]) -> list[float]:
    """Return the discounted counts 0 to k, given how many n-grams occur 0, 1, ..., k + 1 times.

    Katz's scaling makes the total discounted mass equal that of the singletons, while leaving
    counts above k unchanged. A count whose discount ratio is not strictly between 0 and 1 falls
    back to a fixed absolute discount.
    """
    max_discounted = len(frequencies) - 2
    discounted = [0.0]
    correction = (
        (max_discounted + 1) * frequencies[-1] / frequencies[1] if frequencies[1] else 1
    )
    for count in range(1, max_discounted + 1):
        estimate = 0.0
        if frequencies[count] and correction < 1:
            turing_count = (count + 1) * frequencies[count + 1] / frequencies[count]
            estimate = (turing_count - count * correction) / (1 - correction)
        is_valid = 1e-9 < estimate < count - 1e-9
        discounted.append(estimate if is_valid else count - _FALLBACK_DISCOUNT)
    return discounted


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession, size: str) -> Iterator[None]:
    """Temporarily limit the Arrow batch size, which Spark only exposes as a session setting."""
    previous = spark.conf.get(_ARROW_BATCH_BYTES_KEY)
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, size)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, previous)


def _word_id_dtype(statistics: ModelStatistics) -> type:
    """Return int32 if the model's word IDs fit in it, otherwise int64."""
    return np.int32 if statistics.distinct_tokens < 2**31 else np.int64


def _kept(count: Column, discounted: list[float]) -> Column:
    """Return a column expression for the discounted count."""
    lookup_value = get(lit(discounted), count.cast("int"))
    return when(count >= len(discounted), count - _RESERVED_MASS).otherwise(
        lookup_value
    )


def _apply_discounts(counts: np.ndarray, discounted: list[float]) -> np.ndarray:
    """Discount an array of counts. NumPy equivalent of `_kept`, for use within a task."""
    lookup_values = np.take(discounted, counts, mode="clip")
    return np.where(counts >= len(discounted), counts - _RESERVED_MASS, lookup_values)


def _word_probabilities(counts: np.ndarray, statistics: ModelStatistics) -> np.ndarray:
    """Convert word counts to unigram probabilities."""
    discounted = _apply_discounts(counts, statistics.discounted[0])
    return np.where(
        counts > 0, discounted / max(statistics.tokens, 1), statistics.unknown
    )


def _tokenize_blocks(
    documents: DataFrame, is_training: Column, block_bytes: int
) -> DataFrame:
    """Give each text a unique `number` and dictionary-encode its tokens as per-`block` `codes`.

    `new_words` holds the dictionary entries for the codes that a text is the first in its block
    to use: their `hash`, and their `count` in the block's training texts.
    """

    def tokenize(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in slice_by_bytes(texts, block_bytes):
            words = Words(texts[chunk])
            hashes = np.insert(
                words.fingerprints(), words.offsets[1:], _END_FINGERPRINT
            )
            yield hashes.view(np.int64), words.counts + 1

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], _PIECES_PER_BLOCK * block_bytes):
                block = batch[rows]
                hashes, lengths = map(np.concatenate, zip(*tokenize(block["text"])))
                hashes, codes = dictionary(hashes)
                distinct_codes = np.arange(len(hashes), dtype=np.int32)
                train_mask = np.repeat(
                    block["learned_from"].to_numpy(zero_copy_only=False), lengths
                )
                counts = np.bincount(codes[train_mask], minlength=len(distinct_codes))
                entries = pa.StructArray.from_arrays(
                    [distinct_codes, hashes, counts], ["code", "hash", "count"]
                )
                first_token_idx = np.searchsorted(
                    np.maximum.accumulate(codes), distinct_codes
                )
                first_text_idx = (
                    np.searchsorted(segment_offsets(lengths), first_token_idx, "right")
                    - 1
                )
                yield (
                    block.drop_columns("text")
                    .append_column("block", pa.repeat(block["number"][0], len(block)))
                    .append_column("codes", pack_vectors(codes, lengths))
                    .append_column(
                        "new_words", to_list_array(entries, first_text_idx, len(block))
                    )
                )

    texts = documents.select(
        col("doc_id").cast("bigint"), is_true(is_training).alias("learned_from"), "text"
    ).withColumn("number", monotonically_increasing_id())
    schema = (
        "doc_id bigint, learned_from boolean, number bigint, block bigint, codes binary, "
        "new_words array<struct<code: int, hash: bigint, count: bigint>>"
    )
    with _limit_arrow_batch_size(documents.sparkSession, _TEXT_BATCH):
        return materialize(texts.mapInArrow(encode_batches, schema))


def _encode_texts(
    blocks: DataFrame, tables: Snapshot, statistics: ModelStatistics
) -> DataFrame:
    """Map the per-block codes from `_tokenize_blocks` to the model's word IDs, as `tokens`."""

    def map_codes_to_ids(texts: pa.Table, known_words: pa.Table) -> pa.Table:
        codes, lengths = unpack_vectors(texts["codes"].combine_chunks(), np.int32)
        word_ids = np.full(codes.max() + 1, _UNKNOWN_WORD, _word_id_dtype(statistics))
        word_ids[known_words["code"].to_numpy()] = known_words["word_1"].to_numpy()
        tokens = pack_vectors(word_ids.take(codes), lengths)
        return texts.drop_columns(["block", "codes"]).append_column("tokens", tokens)

    block_words = blocks.select(col("block").alias("used_in"), inline("new_words"))
    known_words = block_words.join(tables.read("ngrams_1"), "hash").select(
        "used_in", "code", "word_1"
    )
    cogrouped = (
        blocks.drop("new_words")
        .groupBy("block")
        .cogroup(known_words.groupBy("used_in"))
    )
    schema = "doc_id bigint, learned_from boolean, number bigint, tokens binary"
    return cogrouped.applyInArrow(map_codes_to_ids, schema)


def _build_count_lookup(tables: Snapshot) -> Callable[[np.ndarray], np.ndarray]:
    """Build a lookup from word ID to count. IDs are sorted by count, so each count is one range."""
    range_starts, counts = np.array(
        [[_UNKNOWN_WORD, 0], *tables.state["count_ranges"]]
    ).T

    def search_ranges(word_ids: np.ndarray) -> np.ndarray:
        return counts.take(np.searchsorted(range_starts, word_ids, "right") - 1)

    def lookup_counts(word_ids: np.ndarray) -> np.ndarray:
        # Most tokens have low word IDs, so search once for each of those IDs and reuse the result.
        frequent_counts = search_ranges(np.arange(len(word_ids) // 8 + 1))
        result = frequent_counts.take(word_ids, mode="clip")
        rare_idx = np.flatnonzero(word_ids >= len(frequent_counts))
        result[rare_idx] = search_ranges(word_ids.take(rare_idx))
        return result

    return lookup_counts


def _word_count(tables: Snapshot, word_col: str) -> Column:
    """Look up the training count of each word ID in `word_col`."""
    lookup_counts = _build_count_lookup(tables)

    def get_counts(word_ids: pa.Array) -> pa.Array:
        return pa.array(lookup_counts(word_ids.to_numpy()))

    return arrow_udf(get_counts, "bigint")(word_col)


def _score_unigrams(
    texts: DataFrame, tables: Snapshot, statistics: ModelStatistics
) -> DataFrame:
    """Compute token counts and unigram scores for each text."""
    lookup_counts = _build_count_lookup(tables)
    smoothed_total = statistics.tokens + _BASE_PSEUDO_COUNT * (
        statistics.distinct_tokens + 1
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_ids, lengths = unpack_vectors(
                batch["tokens"], _word_id_dtype(statistics)
            )
            counts, starts = lookup_counts(word_ids), segment_offsets(lengths)[:-1]
            probability = _word_probabilities(counts, statistics)
            baseline_prob = (counts + _BASE_PSEUDO_COUNT) / smoothed_total
            terms = (
                np.minimum(counts, 1),
                np.log10(baseline_prob),
                np.log10(probability),
            )
            sums = [
                lengths.astype(np.int64),
                *(np.add.reduceat(term, starts) for term in terms),
            ]
            batch = batch.drop_columns("tokens")
            names = [*batch.column_names, "n_tokens", "n_known", "base_score", "score"]
            yield pa.record_batch([*batch.columns, *sums], names=names)

    schema = (
        "doc_id bigint, learned_from boolean, number bigint, n_tokens bigint, n_known bigint, "
        "base_score double, score double"
    )
    return texts.mapInArrow(score_batches, schema)


def _with_summed_scores(unigram_scores: DataFrame, terms: list[DataFrame]) -> DataFrame:
    """Replace each text's unigram `score` with the sum of its score terms."""
    totals = union_all(terms).groupBy("number").agg(F.sum("score").alias("score"))
    return unigram_scores.drop("score").join(totals, "number")


def _part(ngrams: DataFrame, order: int, part: int, n_parts: int) -> DataFrame:
    """Filter to one part, keyed on the penultimate word, which all an n-gram's contexts share."""
    return ngrams.filter(col(f"word_{order - 1}") % n_parts == part)


def _join_ngram_counts(tokens: DataFrame, ngrams: Mapping[int, DataFrame]) -> DataFrame:
    """Left-join the `ngrams` tables to add `count_<n>` for orders 2 and up, with 0 for no match."""
    for n, table in ngrams.items():
        join_keys = word_columns(max(ngrams))[-n:]
        count_col = f"count_{n}"
        counts = table.select(*word_columns(n), "count").toDF(*join_keys, count_col)
        tokens = skew_safe_join(tokens, counts, join_keys, "left").fillna(
            0, [count_col]
        )
    return tokens


def _compute_score_terms(
    tokens: DataFrame, tables: Snapshot, settings: KatzSettings
) -> tuple[DataFrame, DataFrame]:
    """Return a `score` term for each counted token, and the tokens that need backoff.

    A term is the log10 of a stored n-gram's discounted count divided by the total of the next
    token's context. This avoids a context lookup, since a token's context is the previous token's
    lower-order n-gram.
    """
    order = settings.order
    word_cols = word_columns(settings.order)
    tokens = tokens.withColumn("count_1", _word_count(tables, word_cols[-1]))
    for n in range(3, order + 1):
        is_unpadded = col(word_cols[-n]) != START_PADDING_ID
        tokens = tokens.withColumn(
            f"count_{n}", when(is_unpadded, col(f"count_{n}")).otherwise(0)
        )
    count = col(f"count_{order}")
    next_total = col(f"count_{order - 1}")
    is_stored = count >= settings.min_count(order)
    # The end token doubles as the first word's context, which is full-length only for bigrams.
    has_next = lit(order == 2) | (col(word_cols[-1]) != tables.state["end_word"])
    numerator = when(
        is_stored, _kept(count, tables.state["statistics"]["discounted"][-1])
    ).otherwise(1)
    score = log10(
        numerator / when(has_next & (next_total > 0), next_total).otherwise(1)
    )
    count_cols = (f"count_{n}" for n in range(1, order + 1))
    backoff_tokens = tokens.filter(~is_stored).select(
        "number", *word_cols[:-1], *count_cols
    )
    return tokens.select("number", score.alias("score")), backoff_tokens


def _merge_partial_sums(partial_sums: Arrays) -> Arrays:
    """Aggregate partial sums of `_SUM_COLUMNS` into one row per context."""
    groups = SortedGroups(
        [word.astype(np.int64) for word in reversed(get_word_arrays(partial_sums))]
    )
    sums = (groups.sums(partial_sums[column]) for column in _SUM_COLUMNS)
    return dict(zip(partial_sums, [*reversed(groups.keys()), *sums], strict=True))


def _lookup_context_sums(contexts: Columns, partial_sums: Arrays) -> np.ndarray:
    """Return each context's `_SUM_COLUMNS` totals, or zeros if it is not in `partial_sums`."""
    combined = (
        np.concatenate(pair, dtype=np.int64)
        for pair in zip(contexts, get_word_arrays(partial_sums))
    )
    groups = SortedGroups([words - START_PADDING_ID for words in combined][::-1])
    group_ids = groups.of_rows()[: len(contexts[0])]
    sums = (
        groups.sums(np.pad(partial_sums[column], (len(group_ids), 0)))
        for column in _SUM_COLUMNS
    )
    return np.array([totals.take(group_ids) for totals in sums], np.float64)


class _Estimator:
    """Computes model table rows and score terms for each group produced by `count_groups`."""

    def __init__(
        self, tables: Snapshot, settings: KatzSettings, layout: Layout, hot: HotCounts
    ) -> None:
        self._settings = settings
        self._order = settings.order
        self._layout = layout
        self._hot = hot
        self._statistics = ModelStatistics(**tables.state["statistics"])
        self._count_of = _build_count_lookup(tables)
        self._end_word = tables.state["end_word"]
        self._hot_sums = np.zeros((len(_SUM_COLUMNS), len(layout.ways)))

    def ngrams(self, n: int, arrays: Arrays) -> Arrays:
        """Build the group's rows of `ngrams_<n>`."""
        group = self._group(arrays, n)
        seen_rows, counts = group.seen[n], group.counts[n]
        stored_rows = seen_rows[counts.take(seen_rows) >= self._settings.min_count(n)]
        words = (word.take(stored_rows).astype(np.int64) for word in group.words[-n:])
        rows = dict(zip(word_columns(n), words), count=counts.take(stored_rows))
        if n == 2:
            rows["probability"] = self._kept(2, rows["count"]) / self._count_of(
                rows["word_1"]
            )
        return rows

    def contexts(self, n: int, arrays: Arrays) -> Arrays:
        """Build `contexts_<n>` rows for unsplit contexts. Hot contexts get only a partial sum."""
        group = self._group(arrays, n)
        seen_rows = group.seen[n]
        return _merge_partial_sums(
            self._shares(group, n, seen_rows[~self._is_divided(group, n, seen_rows)])
        )

    def learn_hot_contexts(self, contexts: Arrays) -> None:
        """Cache the fully aggregated sums of one order's hot contexts for use in scoring."""
        words = get_word_arrays(contexts)
        _, hot_idx = self._layout.hot_suffixes(words[-1], words)[len(words)]
        self._hot_sums[:, hot_idx] = [contexts[column] for column in _SUM_COLUMNS]

    def terms(self, arrays: Arrays) -> np.ndarray:
        """Compute each row's term as in `_compute_score_terms`, plus backoff for unsplit contexts."""
        group = self._group(arrays, self._order)
        count = group.counts[self._order]
        next_total = self._counts(group, self._order - 1)
        is_stored = count >= self._settings.min_count(self._order)
        numerator = np.where(is_stored, self._kept(self._order, count), 1)
        backoff_rows = np.flatnonzero(~is_stored)
        backoff_rows = backoff_rows[~self._is_divided(group, self._order, backoff_rows)]
        is_local = ~np.isin(group.words[-2], self._layout.hot_words)
        partial_sums = {
            f"contexts_{n}": self._shares(group, n, seen_rows[is_local.take(seen_rows)])
            for n, seen_rows in group.seen.items()
        }
        numerator[backoff_rows] = self._backed_off(
            self._tokens(group, backoff_rows), partial_sums
        )
        has_next = (self._order == 2) | (group.words[-1] != self._end_word)
        return np.log10(numerator / np.maximum(next_total * has_next, 1))

    def split_divided(self, arrays: Arrays) -> Tables:
        """Return a group's partial sums for split contexts, and their backoff tokens (`backing`)."""
        group = self._group(arrays, self._order)
        repeats = arrays["times"]
        tables = {}
        for n in range(3, self._order + 1):
            split_rows = group.seen[n][self._is_divided(group, n, group.seen[n])]
            tables[f"contexts_{n}"] = _merge_partial_sums(
                self._shares(group, n, split_rows)
            )
        needs_backoff = group.counts[self._order] < self._settings.min_count(
            self._order
        )
        needs_backoff[needs_backoff] = self._is_divided(
            group, self._order, np.flatnonzero(needs_backoff)
        )
        tokens = self._tokens(
            group, np.repeat(np.flatnonzero(needs_backoff), repeats[needs_backoff])
        )
        return tables | {
            "backing": {
                "number": arrays["number"][np.repeat(needs_backoff, repeats)],
                **tokens,
            }
        }

    def merge_divided(self, tables: Tables) -> Tables:
        """Merge the partial sums from `split_divided` and compute its backoff tokens' `terms`."""
        tokens = tables["backing"]
        contexts = {
            name: _merge_partial_sums(partial_sums)
            for name, partial_sums in tables.items()
            if name != "backing"
        }
        score = np.log10(self._backed_off(tokens, contexts))
        return contexts | {"terms": {"number": tokens["number"], "score": score}}

    def _group(self, arrays: Arrays, n: int) -> NgramGroup:
        return NgramGroup.completed(arrays, n, self._layout, self._hot)

    def _is_divided(self, group: NgramGroup, n: int, rows: np.ndarray) -> np.ndarray:
        return self._layout.is_divided([word.take(rows) for word in group.words[-n:-1]])

    def _kept(self, n: int, counts: np.ndarray) -> np.ndarray:
        return _apply_discounts(counts, self._statistics.discounted[n - 1])

    def _counts(
        self, group: NgramGroup, n: int, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the training count of the last `n` words of each selected row."""
        return group.counts[n][rows] if n > 1 else self._count_of(group.words[-1][rows])

    def _shares(self, group: NgramGroup, n: int, seen_rows: np.ndarray) -> Arrays:
        """Return each selected n-gram's context and its contribution to `_SUM_COLUMNS`."""
        count = self._counts(group, n, seen_rows)
        lower_count = self._counts(group, n - 1, seen_rows)
        is_stored = count >= self._settings.min_count(n)
        terms = (
            count,
            self._kept(n, count) * is_stored,
            self._kept(n - 1, lower_count) * is_stored,
        )
        context = (word.take(seen_rows) for word in group.words[-n:-1])
        return dict(zip(_context_columns(n), [*context, *terms]))

    def _tokens(self, group: NgramGroup, rows: np.ndarray) -> Arrays:
        """Return each selected row's longest context and its count at every order."""
        context = (word.take(rows) for word in group.words[:-1])
        counts = (self._counts(group, n, rows) for n in range(1, self._order + 1))
        return dict(zip(_token_columns(self._order), [*context, *counts]))

    def _backed_off(self, tokens: Arrays, contexts: Tables) -> np.ndarray:
        """Return each token's probability, multiplied by its longest context's total if observed.

        `tokens` comes from `_tokens`. `contexts` must hold all partial sums for the tokens'
        non-hot contexts.
        """
        words = get_word_arrays(tokens)
        total = max(self._statistics.tokens, 1)
        probability = _word_probabilities(tokens["count_1"], self._statistics)
        for length, (hot_rows, hot_idx) in self._layout.hot_suffixes(
            words[-1], words
        ).items():
            n = length + 1
            sums = np.zeros((len(_SUM_COLUMNS), len(probability)))
            if partial_sums := contexts.get(f"contexts_{n}"):
                sums = _lookup_context_sums(words[-length:], partial_sums)
            sums[:, hot_rows] = self._hot_sums[:, hot_idx]
            (context_total, discounted_sum, lower_sum), count = (
                sums,
                tokens[f"count_{n}"],
            )
            weight = (1 - discounted_sum / np.maximum(context_total, 1)) / (
                1 - lower_sum / total
            )
            total = np.maximum(context_total, 1)
            is_stored = count >= self._settings.min_count(n)
            probability = np.where(
                is_stored, self._kept(n, count) / total, weight * probability
            )
        return probability * total


@dataclass(frozen=True)
class _NgramCounts:
    """The `count_groups` output for each part, and the global counts of the hot n-grams."""

    layout: Layout
    parts: list[DataFrame]
    hot: HotCounts


def _fit(
    commit: Commit, documents: DataFrame, is_training: Column, settings: KatzSettings
) -> tuple[DataFrame, list[DataFrame]]:
    """Fit and write a model. Return the unigram scores and, above order 1, the `score` terms."""

    def encode_documents() -> DataFrame:
        blocks = _tokenize_blocks(documents, is_training, settings.block_bytes)
        return _encode_texts(
            blocks, commit, _write_vocabulary(commit, blocks, settings)
        )

    commit.state["settings"], materializer = asdict(settings), make_materializer()
    with scratch_scope():
        texts = materialize_steps(documents.sparkSession, encode_documents)
        statistics = ModelStatistics(**commit.state["statistics"])
        scores = materializer(_score_unigrams(texts, commit, statistics))
        if settings.order == 1:
            return scores, []
        n_texts, n_tokens = scores.agg(
            F.count("*"), zeroifnull(F.sum("n_tokens"))
        ).first()
        counts = _count_ngrams(
            texts.drop("doc_id"),
            n_tokens,
            _word_id_dtype(statistics),
            settings,
            materializer,
        )
    orders = range(2, settings.order + 1)
    commit.state["statistics"]["discounted"] += [
        _compute_discounted_counts(counts, n, settings) for n in orders
    ]
    layout, terms = counts.layout, []
    estimator = _Estimator(commit, settings, layout, counts.hot)
    for n in orders:
        _write_ngram_order(commit, counts, n, estimator)
    if settings.order > 2 and layout.hot_words.size:
        for part in np.unique(layout.hot_words % layout.parts):
            with scratch_scope():
                terms.append(
                    materializer(
                        _write_split_contexts(
                            commit, counts.parts[part], layout, estimator
                        )
                    )
                )
    # Map-side aggregation gets less effective with more texts, at worst shuffling a term per token.
    parts = (
        [union_all(counts.parts)] if n_texts <= settings.group_tokens else counts.parts
    )
    return scores, terms + [
        materializer(sum_per_text(part, layout, estimator.terms)) for part in parts
    ]


def _count_ngrams(
    texts: DataFrame,
    n_tokens: int,
    word_dtype: type,
    settings: KatzSettings,
    materializer: Callable[[DataFrame], DataFrame],
) -> _NgramCounts:
    """Count the n-grams in `texts`, materializing each part with `materializer`."""
    order = settings.order
    group_tokens = min(settings.group_tokens, settings.part_tokens)
    layout = Layout.of(
        texts, order, word_dtype, n_tokens, settings.parts(n_tokens), group_tokens
    )
    count_cap = settings.max_discounted + 2
    parts = [
        materializer(count_groups(texts, part, layout, count_cap))
        for part in range(layout.parts)
    ]
    return _NgramCounts(layout, parts, HotCounts.of(union_all(parts), layout))


def _context_columns(n: int) -> list[str]:
    return [*word_columns(n - 1), *_SUM_COLUMNS]


def _token_columns(order: int) -> list[str]:
    return [*word_columns(order - 1), *(f"count_{n}" for n in range(1, order + 1))]


def _context_schema(n: int) -> str:
    return (
        _bigint_schema(*word_columns(n - 1), "total")
        + ", kept double, kept_lower double"
    )


def _bigint_schema(*names: str) -> str:
    return ", ".join(f"{name} bigint" for name in names)


def _count_frequencies(counts: DataFrame, settings: KatzSettings) -> list[int]:
    """Return a histogram of n-gram counts, starting at 0. The last bin includes all higher counts."""
    count_cap = settings.max_discounted + 2
    histogram = dict(counts.groupBy(least("count", lit(count_cap))).count().collect())
    return [histogram.get(count, 0) for count in range(count_cap + 1)]


def _compute_discounted_counts(
    counts: _NgramCounts, order: int, settings: KatzSettings
) -> list[float]:
    """Compute the Good-Turing discounted counts for one order."""
    count_cap = settings.max_discounted + 2
    hot_counts = counts.hot.counts[counts.hot.orders == order]
    frequencies = np.bincount(
        np.minimum(hot_counts, count_cap), minlength=count_cap + 1
    ).tolist()
    group_frequencies = union_all(counts.parts).select(
        posexplode(f"frequencies_{order}")
    )
    for count, frequency in group_frequencies.groupBy("pos").sum("col").collect():
        frequencies[count] += frequency
    return good_turing_counts(frequencies[:-1])


@scratch_scope()
def _write_vocabulary(
    commit: Commit, blocks: DataFrame, settings: KatzSettings
) -> ModelStatistics:
    """Write the vocabulary and its statistics, assigning word IDs by descending frequency."""
    count = col("count")
    training_words = blocks.select(inline("new_words")).filter(count > 0)
    counts = materialize(
        training_words.groupBy("hash").agg(F.sum(count).alias("count"))
    )
    frequencies = _count_frequencies(counts, settings)
    n_tokens = counts.agg(F.sum(count)).first()[0] or 0
    discounted = good_turing_counts(frequencies[:-1])
    discounts = [raw - adjusted for raw, adjusted in enumerate(discounted)] + [
        _RESERVED_MASS
    ] * 2
    total_discount = sum(
        n_words * discount
        for n_words, discount in zip(frequencies, discounts, strict=True)
    )
    unknown_prob = total_discount / n_tokens if n_tokens else 1.0

    ranked = number_rows(
        counts.withColumn("rarity", -count), "word_1", ["rarity", "hash"]
    )
    probability = (_kept(count, discounted) / max(n_tokens, 1)).alias("probability")
    vocabulary = commit.replace(
        "ngrams_1", ranked.select("word_1", "hash", count, probability)
    )
    end_row = vocabulary.filter(col("hash") == _END_FINGERPRINT).first()
    # Safe to collect: N tokens have fewer than sqrt(2N) distinct counts.
    ranges = vocabulary.groupBy(count).agg(F.min("word_1")).collect()
    statistics = ModelStatistics(n_tokens, sum(frequencies), [discounted], unknown_prob)
    commit.state.update(
        statistics=asdict(statistics),
        end_word=end_row.word_1 if end_row else _UNKNOWN_WORD,
        count_ranges=sorted([first_id, word_count] for word_count, first_id in ranges),
    )
    return statistics


@parquet_options(_DELTA_ENCODING_OPTIONS)
def _write_ngram_order(
    commit: Commit, counts: _NgramCounts, n: int, estimator: _Estimator
) -> None:
    """Write the n-grams and contexts of one order, excluding split contexts."""
    layout = counts.layout
    groups = union_all(counts.parts)
    context_table = f"contexts_{n}"
    schema = _bigint_schema(*word_columns(n), "count") + (
        ", probability double" if n == 2 else ""
    )
    ngrams = map_groups(groups, layout, n, partial(estimator.ngrams, n), schema)
    commit.append(f"ngrams_{n}", ngrams)

    aggregate_contexts = partial(estimator.contexts, n)
    schema = _context_schema(n)
    commit.append(
        context_table,
        map_groups(groups, layout, n, aggregate_contexts, schema, hot=False),
    )
    if (layout.hot_words if n == 2 else layout.hot_ngrams).size:
        partial_sums = map_groups(
            groups, layout, n, aggregate_contexts, schema, hot=True
        )
        sums = (F.sum(column).alias(column) for column in _SUM_COLUMNS)
        hot_contexts = materialize(
            partial_sums.groupBy(*word_columns(n - 1)).agg(*sums)
        )
        commit.append(context_table, hot_contexts)
        # Safe to collect: the row count is bounded by the layout's hot words and n-grams.
        rows = hot_contexts.toArrow()
        estimator.learn_hot_contexts(
            {column: rows[column].to_numpy() for column in rows.column_names}
        )


def _write_split_contexts(
    commit: Commit, groups: DataFrame, layout: Layout, estimator: _Estimator
) -> DataFrame:
    """Write one part's split contexts and return their backoff `score` per text `number`."""
    orders = {f"contexts_{n}": n for n in range(3, layout.order + 1)}
    context_cols = {name: _context_columns(n) for name, n in orders.items()}
    regrouped = regroup_by_context(
        groups,
        layout,
        estimator.split_divided,
        context_cols | {"backing": ["number", *_token_columns(layout.order)]},
        estimator.merge_divided,
        context_cols | {"terms": ["number", "score"]},
    )
    regrouped = materialize(regrouped)
    with parquet_options(_DELTA_ENCODING_OPTIONS):
        for name, n in orders.items():
            commit.append(
                name, unpack_regrouped_rows(regrouped, name, layout, _context_schema(n))
            )
    return sum_regrouped_scores(regrouped, "terms", layout)
