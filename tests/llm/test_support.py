import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from probewatch.llm.support.arrays import SortedGroups, HashedGroups
from probewatch.llm.support.union_find import LINK_SCHEMA, union_find
from probewatch.llm.support.words import Words, decode_texts, slice_by_bytes
from tests.llm.corpus import tokenize

hypothesis_settings = settings(database=None, deadline=None)
texts_strategy = st.lists(
    st.none() | st.text("abAB é😀\n\x00", max_size=30), max_size=6
)


@hypothesis_settings
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 5, 2**31, 2**40])] * 3)))
def test_group_keys_and_sizes_match_counter(rows):
    for groups_cls in (HashedGroups, SortedGroups):
        groups = groups_cls(list(np.array(rows, np.int64).reshape(-1, 3).T))
        keys = list(zip(*(column.tolist() for column in groups.keys())))
        assert sorted(zip(keys, groups.sizes())) == sorted(Counter(rows).items())
        assert [keys[group] for group in groups.of_rows()] == rows
    assert keys == sorted(keys)


@hypothesis_settings
@given(texts_strategy)
def test_words_match_regex_tokenizer(rows):
    words = Words(pa.array(["skipped", *rows], pa.string())[1:])
    expected = [word for text in rows for word in tokenize(text)]
    vocabulary, tokens = words.vocabulary()
    assert [decode_texts(vocabulary)[token] for token in tokens] == expected
    assert words.counts.tolist() == [len(tokenize(text)) for text in rows]
    hashes = words.fingerprints().tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


@hypothesis_settings
@given(texts_strategy, st.integers(1, 80))
def test_slice_by_bytes_covers_all_rows_and_respects_limit(rows, max_bytes):
    chunks = [
        rows[row_slice]
        for row_slice in slice_by_bytes(pa.array(rows, pa.string()), max_bytes)
    ]
    assert sum(chunks, []) == rows
    sizes = [
        sum(len((text or "").encode()) for text in chunk)
        for chunk in chunks
        if len(chunk) > 1
    ]
    assert max(sizes, default=0) <= max_bytes


def test_union_find_merges_chain_and_star_components_across_partitions(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(-500, 500), 400)
    chain, star = nodes[:250], nodes[250:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star), (900, 900)]
    rng.shuffle(edges)
    components_df = union_find(
        spark.createDataFrame(edges, LINK_SCHEMA).repartition(8), task_links=50
    )
    expected = {
        node: min(component)
        for component in (chain, star)
        for node in component
        if node != min(component)
    }
    assert sorted(map(tuple, components_df.collect())) == sorted(expected.items())
