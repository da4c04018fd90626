"""Distributed n-gram counting over texts encoded as word IDs.

An n-gram shares its penultimate word with all its suffixes and contexts, so that word is the
grouping key. To limit skew, n-grams with a hot penultimate word are salted by their last word,
those ending in a hot bigram by the word before it, and so on. As a result, only the few hot n-grams
are counted in multiple groups. A context ending in a hot word also spans groups. Unless it is hot
itself, it is called *divided*, and `regroup_by_context` co-locates its rows again.

Texts have the columns `number`, `learned_from` and `tokens`, whose last element is the end token.
Values are shuffled as packed vectors (`pack_vectors`), since the overhead of one row per token
would far exceed the cost of counting it.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, struct

from probewatch.llm.support.arrays import (
    Columns,
    SortedGroups,
    pack_vectors,
    unpack_vectors,
    hash_rows,
    segment_offsets,
)

Arrays = dict[str, np.ndarray]
Tables = dict[str, Arrays]

# Left-pads an n-gram that would start before the end token preceding its text.
START_PADDING_ID = -1

# A word or n-gram is hot if its tokens would fill this fraction of a group.
_HOT_SHARE = 1 / 4
# Expected number of sampled tokens for a key right at the hot threshold.
_HOT_SAMPLES = 100
# Number of salt buckets for a key at the threshold. Hotter keys get proportionally more.
_MIN_SPLITS = 4
# Number of groups that each task counts sequentially.
_GROUPS_PER_TASK = 3
# A task flushes its partial sums once they cover this many texts.
_TEXTS_PER_TASK = 500_000

_TYPES = {
    "group": np.int32,
    "learned_from": np.bool_,
    "count": np.int32,
    "times": np.int32,
    "score": np.float64,
    "kept": np.float64,
    "kept_lower": np.float64,
}


def word_columns(order: int) -> list[str]:
    """Return the word column names for an n-gram of the given order."""
    return [f"word_{position}" for position in range(1, order + 1)]


def get_word_arrays(table: Arrays) -> list[np.ndarray]:
    """Return the arrays for a table's `word_columns`."""
    return [values for name, values in table.items() if name.startswith("word_")]


def dictionary(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `values` as distinct values in first-seen order and indices into them."""
    # Arrow's default memory pool would retain memory that NumPy could otherwise reuse.
    encoded = pc.dictionary_encode(
        pa.array(values), memory_pool=pa.system_memory_pool()
    )
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


@dataclass(frozen=True)
class Layout:
    """Scheme for partitioning tokens across tasks. Results do not depend on the partitioning.

    Attributes:
        order: The maximum n-gram length.
        word_type: The NumPy dtype of the word IDs.
        parts: The number of sequential shuffles.
        groups: The number of groups per shuffle.
        hot_words: The IDs of words that would cause skew as grouping keys, in ascending order.
        hot_ngrams: The 64-bit hashes of longer n-grams that would cause skew, in ascending order.
        ways: The number of salt buckets for each hot word, followed by each hot n-gram. An index
            into this array is the *hot key index* of the word or n-gram (the `place` column).
    """

    order: int
    word_type: type
    parts: int
    groups: int
    hot_words: np.ndarray
    hot_ngrams: np.ndarray
    ways: np.ndarray

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        order: int,
        word_type: type,
        num_tokens: int,
        parts: int,
        group_size: int,
    ) -> "Layout":
        """Build a layout by sampling for hot keys. Sampling error only affects group balance."""
        threshold = group_size * _HOT_SHARE
        rate = min(1, _HOT_SAMPLES / threshold)

        def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                length = len(unpack_vectors(batch["tokens"], word_type)[0])
                rng = np.random.default_rng(batch["number"][0].as_py())
                ends = np.sort(
                    rng.choice(length, rng.binomial(length, rate), replace=False)
                )
                words = get_word_arrays(_extract_ngrams(batch, ends, order, word_type))
                hashes = (
                    hash_rows(words[-n:]).view(np.int64) for n in range(2, order + 1)
                )
                keys = np.concatenate([words[-2], *hashes])
                yield pa.record_batch(
                    {"is_hash": np.arange(len(keys)) >= len(ends), "key": keys}
                )

        by_key = texts.mapInArrow(sample_keys, "is_hash boolean, key bigint").groupBy(
            "is_hash", "key"
        )
        frequent_df = by_key.count().filter(F.col("count") > threshold * rate)
        hot = sorted(frequent_df.collect()) if num_tokens > threshold else []
        words, ngrams = (
            [row.key for row in hot if row.is_hash == flag] for flag in (False, True)
        )
        splits = np.uint64(
            [math.ceil(_MIN_SPLITS * row["count"] / (threshold * rate)) for row in hot]
        )
        min_groups = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_groups = math.ceil(max(min_groups, num_tokens / group_size) / parts)
        return cls(
            order,
            word_type,
            parts,
            num_groups,
            np.int64(words),
            np.int64(ngrams),
            splits,
        )

    def hot_suffixes(
        self, key_words: np.ndarray, words: Columns
    ) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Map each suffix length to the rows that are hot up to it and their hot key indices.

        Length 1 is checked against `key_words`, the grouping key of the rows in `words`.
        """
        rows = np.flatnonzero(np.isin(key_words, self.hot_words))
        suffixes = {1: (rows, self.hot_words.searchsorted(key_words.take(rows)))}
        for n in range(2, len(words) + 1):
            rows = rows if self.hot_ngrams.size else rows[:0]
            hashes = hash_rows([col.take(rows) for col in words[-n:]]).view(np.int64)
            indices = self.hot_ngrams.searchsorted(hashes)
            is_hot = self.hot_ngrams.take(indices, mode="clip") == hashes
            rows = rows[is_hot]
            suffixes[n] = rows, len(self.hot_words) + indices[is_hot]
        return suffixes

    def group_of(self, key_words: np.ndarray, table: Arrays) -> np.ndarray:
        """Assign each row a group ID by hashing `key_words`.

        Hot keys are salted by the row's shortest non-hot suffix, or by its text ID if it has none.
        """
        keys = key_words.astype(np.uint64)
        words = get_word_arrays(table)
        for n, (rows, key_indices) in self.hot_suffixes(key_words, words).items():
            if not rows.size:
                break
            salt_columns = words[-n - 1 :] if n < len(words) else [table["number"]]
            salt = hash_rows([col.take(rows) for col in salt_columns]) % self.ways.take(
                key_indices
            )
            keys[rows] = hash_rows([key_indices, salt])
        return hash_rows([keys]) % np.uint64(self.groups)

    def is_divided(self, context: Columns) -> np.ndarray:
        """Flag contexts that end in a hot word but, ignoring padding, are not hot themselves."""
        divided = np.zeros(len(context[-1]), bool)
        for n, (rows, _) in self.hot_suffixes(context[-1], context).items():
            divided[rows] = (
                n < len(context) and context[-n - 1].take(rows) != START_PADDING_ID
            )
        return divided

    def type_of(self, column: str) -> type:
        """Return the element dtype of a packed vector column."""
        return (
            self.word_type
            if column.startswith("word_")
            else _TYPES.get(column, np.int64)
        )

    def arrays(self, batch: pa.RecordBatch) -> Arrays:
        """Unpack each column's vectors into a single flat array."""
        return {
            name: unpack_vectors(batch[name], self.type_of(name))[0]
            for name in batch.column_names
        }


@dataclass(frozen=True)
class HotCounts:
    """Hot n-gram totals by `Layout` hot key index, with zeros for those not seen in training.

    Attributes:
        orders: The length of each n-gram.
        counts: The training count of each n-gram across all groups.
        owners: The single group that includes each n-gram among its distinct n-grams.
    """

    orders: np.ndarray
    counts: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, groups_df: DataFrame, layout: Layout) -> "HotCounts":
        """Aggregate the partial counts (`shares`) from all `count_groups` output."""
        totals = np.zeros((3, len(layout.ways)), np.int64)
        if layout.hot_ngrams.size:
            partials = groups_df.select(inline("shares")).groupBy("place", "order")
            for key_index, *values in partials.agg(
                F.sum("count"), F.min("group")
            ).collect():
                totals[:, key_index] = values
        return cls(*totals)


class NgramGroup:
    """A group's distinct highest-order n-grams, sorted so that equal suffixes are adjacent.

    Attributes:
        words: One array of word IDs per n-gram position.
        counts: For each order from 2, the training count of each n-gram's suffix of that length.
        seen: For each order from 2, the first row index of each such suffix seen in training.
    """

    def __init__(self, arrays: Arrays, order: int) -> None:
        self.words = [arrays[name] for name in word_columns(order)]
        self.counts, self.seen = {}, {}
        prefix_sums = segment_offsets(arrays["count"])
        is_first = _run_start_mask(self.words[-1])
        for n in range(2, order + 1):
            is_first |= _run_start_mask(self.words[-n])
            starts = np.flatnonzero(is_first)
            counts = np.diff(prefix_sums.take(starts), append=prefix_sums[-1])
            counts *= self.words[-n].take(starts) != START_PADDING_ID
            self.counts[n] = counts.take(np.cumsum(is_first) - 1)
            self.seen[n] = starts.compress(counts > 0)

    @classmethod
    def completed(
        cls, arrays: Arrays, order: int, layout: Layout, hot: HotCounts
    ) -> "NgramGroup":
        """Build a group whose hot n-grams have global counts and are `seen` only by their owner."""
        group = cls(arrays, order)
        suffixes = layout.hot_suffixes(group.words[-2], group.words)
        for n, counts in group.counts.items():
            rows, key_indices = suffixes[n]
            counts[rows] = hot.counts.take(key_indices)
            non_owned_rows = rows[hot.owners.take(key_indices) != arrays["group"][0]]
            if non_owned_rows.size:
                group.seen[n] = np.setdiff1d(
                    group.seen[n], non_owned_rows, assume_unique=True
                )
        return group


def token_rows(texts: DataFrame, order: int, word_type: type) -> DataFrame:
    """Return one row per token with the words of its highest-order n-gram."""

    def explode_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, _ = unpack_vectors(batch["tokens"], word_type)
            tokens = _extract_ngrams(batch, np.arange(len(words)), order, word_type)
            int64_words = {
                name: tokens[name].astype(np.int64) for name in word_columns(order)
            }
            yield pa.record_batch(tokens | int64_words)

    word_ddl = ", ".join(f"{name} bigint" for name in word_columns(order))
    return texts.mapInArrow(
        explode_tokens, f"number bigint, learned_from boolean, {word_ddl}"
    )


def count_groups(
    texts: DataFrame, part: int, layout: Layout, max_count: int
) -> DataFrame:
    """Count the n-grams in one part of the tokens, returning one row of packed vectors per group.

    Each distinct highest-order n-gram has its words, its training `count` and its total number of
    occurrences, `times`. `number` holds the text ID of each occurrence. `frequencies_<n>` is a
    histogram of the counts for order n from 0 to `max_count`, with higher counts in the last bin.
    It excludes hot n-grams, whose partial counts are listed in `shares`. N-grams with a hot
    penultimate word are stored in separate `hot_<name>` columns so they can be read on their own.
    """
    order = layout.order
    names = word_columns(layout.order)

    def partition_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, _ = unpack_vectors(batch["tokens"], layout.word_type)
            # In NumPy, division by a constant is faster than modulo.
            remainders = words - words // layout.parts * layout.parts
            ends = np.flatnonzero(np.roll(remainders == part, 1))
            tokens = _extract_ngrams(batch, ends, order, layout.word_type)
            yield _pack_by_group(tokens, layout.group_of(tokens[names[-2]], tokens))

    def histogram(counts: np.ndarray) -> np.ndarray:
        return np.bincount(np.minimum(counts, max_count), minlength=max_count + 1)

    def count_ngrams(rows: pa.Table) -> pa.Table:
        tokens = _unpack_group(rows, layout)
        *prefix, penultimate, last = (
            tokens[name].astype(np.int64) - START_PADDING_ID for name in names
        )
        by_ngram = SortedGroups([penultimate, last, *reversed(prefix)])
        first_rows = by_ngram.order.take(by_ngram.starts)
        arrays = {name: tokens[name].take(first_rows) for name in names} | {
            "count": by_ngram.sums(tokens["learned_from"]).astype(_TYPES["count"]),
            "times": by_ngram.sizes().astype(_TYPES["times"]),
            "number": tokens["number"].take(by_ngram.order),
        }
        is_hot = np.isin(arrays[names[-2]], layout.hot_words)
        row = {}
        for name, values in arrays.items():
            hot_mask = (
                np.repeat(is_hot, arrays["times"]) if name == "number" else is_hot
            )
            for column, subset in (
                (name, values[~hot_mask]),
                (f"hot_{name}", values[hot_mask]),
            ):
                row[column] = pack_vectors(subset, [len(subset)])
        group = NgramGroup(arrays, order)
        group_id = rows["group"][0].as_py()
        partials = []
        suffixes = layout.hot_suffixes(group.words[-2], group.words)
        for n, seen in group.seen.items():
            hot_rows, key_indices = suffixes[n]
            key_indices, first_indices = np.unique(key_indices, return_index=True)
            hot_counts = group.counts[n].take(hot_rows[first_indices])
            partials += [
                (i, n, count, group_id)
                for i, count in zip(key_indices, hot_counts)
                if count
            ]
            freqs = histogram(group.counts[n].take(seen)) - histogram(
                hot_counts[hot_counts > 0]
            )
            row[f"frequencies_{n}"] = [freqs]
        row["group"] = pack_vectors(np.array([group_id], _TYPES["group"]), [1])
        return pa.table(
            row | {"shares": pa.array([partials], pa.list_(pa.struct(partial_fields)))}
        )

    word_ddl = ", ".join(f"{name} binary" for name in names)
    vector_columns = *names, "count", "times", "number"
    vector_ddl = ", ".join(
        f"{name} binary, hot_{name} binary" for name in vector_columns
    )
    frequency_ddl = ", ".join(
        f"frequencies_{n} array<bigint>" for n in range(2, order + 1)
    )
    partial_fields = dict.fromkeys(["place", "order", "count", "group"], pa.int64())
    partial_ddl = ", ".join(f"{name}: bigint" for name in partial_fields)
    schema = f"{vector_ddl}, {frequency_ddl}, group binary, shares array<struct<{partial_ddl}>>"
    keyed_df = texts.coalesce(_num_tasks(texts, layout)).mapInArrow(
        partition_tokens, f"group int, number binary, learned_from binary, {word_ddl}"
    )
    return _apply_to_groups(keyed_df, layout, count_ngrams, schema)


def regroup_by_context(
    groups_df: DataFrame,
    layout: Layout,
    split: Callable[[Arrays], Tables],
    split_columns: Mapping[str, Sequence[str]],
    merge: Callable[[Tables], Tables],
    merged_columns: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Apply `split` to n-grams with a hot penultimate word and regroup its tables by context.

    The word columns of those tables hold divided contexts, each of which is co-located with all its
    divided suffixes. The result has one row per new group, with a struct of packed vectors for each
    table that `merge` returns.
    """

    def partition_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for arrays in _iter_groups(batches, layout):
            columns = {"group": np.arange(layout.groups, dtype=_TYPES["group"])}
            non_empty = False
            for name, table in split(arrays).items():
                group_ids = layout.group_of(get_word_arrays(table)[-1], table)
                sizes = np.bincount(group_ids.view(np.int64), minlength=layout.groups)
                columns[name] = _to_struct_array(
                    table, layout, SortedGroups([group_ids]).order, sizes
                )
                non_empty |= sizes > 0
            yield pa.record_batch(columns).filter(non_empty)

    def merge_group(rows: pa.Table) -> pa.Table:
        structs = (rows[name].combine_chunks() for name in split_columns)
        tables = map(layout.arrays, map(pa.RecordBatch.from_struct_array, structs))
        row = {}
        for name, table in merge(dict(zip(split_columns, tables))).items():
            size = len(table[merged_columns[name][0]])
            row[name] = _to_struct_array(table, layout, slice(None), [size])
        return pa.table(row)

    vectors_df = _select_vectors(
        groups_df, layout, layout.order, hot=True, with_texts=True
    )
    keyed_df = vectors_df.coalesce(_num_tasks(groups_df, layout)).mapInArrow(
        partition_contexts, f"group int, {_struct_schema(split_columns)}"
    )
    return _apply_to_groups(
        keyed_df, layout, merge_group, _struct_schema(merged_columns)
    )


def unpack_regrouped_rows(
    df: DataFrame, table_name: str, layout: Layout, schema: str
) -> DataFrame:
    """Unpack one table of the `regroup_by_context` output into rows."""

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for arrays in _iter_groups(batches, layout):
            words = [word.astype(np.int64) for word in get_word_arrays(arrays)]
            yield pa.record_batch(arrays | dict(zip(word_columns(len(words)), words)))

    return df.select(table_name).mapInArrow(unpack_batches, schema)


def sum_regrouped_scores(df: DataFrame, table_name: str, layout: Layout) -> DataFrame:
    """Sum `score` by text `number` for one table of the `regroup_by_context` output."""
    return _aggregate_text_scores(
        df.select(table_name), layout, lambda arrays: arrays["score"]
    )


def map_groups(
    groups_df: DataFrame,
    layout: Layout,
    order: int,
    func: Callable[[Arrays], Arrays],
    schema: str,
    hot: bool | None = None,
    with_texts: bool = False,
) -> DataFrame:
    """Apply `func` to each group from `count_groups`, reading each n-gram's last `order` words.

    `hot` selects n-grams with a hot penultimate word (True), the rest (False) or both (None).
    `times` and `number` are read only if `with_texts` is set.
    """

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(func(arrays)) for arrays in _iter_groups(batches, layout)
        )

    return _select_vectors(groups_df, layout, order, hot, with_texts).mapInArrow(
        map_batches, schema
    )


def sum_per_text(
    groups_df: DataFrame, layout: Layout, score_func: Callable[[Arrays], np.ndarray]
) -> DataFrame:
    """Score each token's n-gram with `score_func` and return the total `score` by text `number`."""
    vectors_df = _select_vectors(
        groups_df, layout, layout.order, hot=None, with_texts=True
    )
    return _aggregate_text_scores(
        vectors_df,
        layout,
        lambda arrays: np.repeat(score_func(arrays), arrays["times"]),
    )


def _aggregate_text_scores(
    vectors_df: DataFrame, layout: Layout, score_func: Callable[[Arrays], np.ndarray]
) -> DataFrame:
    """Sum `score` by text `number`, where `score_func` returns one score per entry of `number`."""

    def sum_by_text(text_ids: np.ndarray, scores: np.ndarray) -> Arrays:
        text_ids, indices = dictionary(text_ids)
        return {"number": text_ids, "score": np.bincount(indices, scores)}

    def partition_by_text(sums: Arrays) -> pa.RecordBatch:
        return _pack_by_group(
            sums, hash_rows([sums["number"]]) % np.uint64(layout.groups)
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for arrays in _iter_groups(batches, layout):
            terms = arrays["number"], score_func(arrays)
            sums = sum_by_text(
                *(map(np.concatenate, zip(sums.values(), terms)) if sums else terms)
            )
            if len(sums["number"]) >= _TEXTS_PER_TASK:
                yield partition_by_text(sums)
                sums = {}
        if sums:
            yield partition_by_text(sums)

    def merge_partial_sums(rows: pa.Table) -> pa.Table:
        return pa.table(sum_by_text(*_unpack_group(rows, layout).values()))

    keyed_df = vectors_df.mapInArrow(
        compute_partial_sums, "group int, number binary, score binary"
    )
    return keyed_df.groupBy("group").applyInArrow(
        merge_partial_sums, "number bigint, score double"
    )


def _num_tasks(df: DataFrame, layout: Layout) -> int:
    """Return the number of tasks used to process one part."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(layout.groups / _GROUPS_PER_TASK))


def _apply_to_groups(
    df: DataFrame, layout: Layout, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to the rows of each `group`, distributing groups evenly across tasks."""
    partitioned_df = df.repartitionById(
        min(_num_tasks(df, layout), layout.groups), "group"
    )
    return partitioned_df.groupBy("group").applyInArrow(func, schema)


def _struct_schema(tables: Mapping[str, Sequence[str]]) -> str:
    fields = (
        ", ".join(f"{column}: binary" for column in columns)
        for columns in tables.values()
    )
    return ", ".join(f"{name} struct<{ddl}>" for name, ddl in zip(tables, fields))


def _to_struct_array(
    table: Arrays, layout: Layout, rows: np.ndarray | slice, sizes: Sequence[int]
) -> pa.StructArray:
    """Pack each consecutive segment of `rows` into a struct with one vector per column."""
    typed = (
        col[rows].astype(layout.type_of(name), copy=False)
        for name, col in table.items()
    )
    return pa.StructArray.from_arrays(
        [pack_vectors(col, sizes) for col in typed], list(table)
    )


def _select_vectors(
    groups_df: DataFrame, layout: Layout, order: int, hot: bool | None, with_texts: bool
) -> DataFrame:
    """Select the `count_groups` columns that `map_groups` reads."""
    extras = ["count", "times", "number"] if with_texts else ["count"]
    prefixes = {True: ["hot_"], False: [""], None: ["hot_", ""]}[hot]
    names = dict(
        zip(word_columns(order) + extras, word_columns(layout.order)[-order:] + extras)
    )
    columns = (
        struct(
            *(F.col(prefix + source).alias(name) for name, source in names.items()),
            "group",
        )
        for prefix in prefixes
    )
    num_tasks = max(
        groups_df.sparkSession.sparkContext.defaultParallelism, layout.groups
    )
    return (
        groups_df.select(*columns)
        .toDF(*(f"{prefix}ngrams" for prefix in prefixes))
        .coalesce(num_tasks)
    )


def _iter_groups(batches: Iterator[pa.RecordBatch], layout: Layout) -> Iterator[Arrays]:
    """Yield the unpacked arrays for each row of the `_select_vectors` output."""
    for batch in batches:
        for row in range(len(batch)):
            subsets = map(pa.RecordBatch.from_struct_array, batch.slice(row, 1).columns)
            tables = list(map(layout.arrays, subsets))
            yield {
                name: np.concatenate([table[name] for table in tables])
                for name in tables[0]
            }


def _pack_by_group(columns: Arrays, group_ids: np.ndarray) -> pa.RecordBatch:
    """Return one row per group, with each column packed into a vector."""
    groups = SortedGroups([group_ids])
    sizes = groups.sizes()
    vectors = {
        name: pack_vectors(col.take(groups.order), sizes)
        for name, col in columns.items()
    }
    return pa.record_batch({"group": groups.keys()[0].astype(np.int32), **vectors})


def _unpack_group(rows: pa.Table, layout: Layout) -> Arrays:
    """Unpack one group's rows from `_pack_by_group` into flat arrays."""
    return layout.arrays(rows.drop_columns("group").combine_chunks().to_batches()[0])


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def _extract_ngrams(
    texts: pa.RecordBatch, ends: np.ndarray, order: int, word_type: type
) -> Arrays:
    """Return the text metadata and highest-order n-gram at each of the ascending indices `ends`."""
    words, lengths = unpack_vectors(texts["tokens"], word_type)
    offsets = segment_offsets(lengths)
    ngrams_per_text = np.diff(np.searchsorted(ends, offsets))
    positions = ends - np.repeat(offsets[:-1], ngrams_per_text)
    tokens = {
        name: np.repeat(texts[name].to_numpy(zero_copy_only=False), ngrams_per_text)
        for name in ("number", "learned_from")
    }
    for name, lag in zip(word_columns(order), reversed(range(order))):
        word = words.take(ends - lag, mode="wrap")
        tokens[name] = np.where(positions >= lag - 1, word, START_PADDING_ID)
    return tokens
