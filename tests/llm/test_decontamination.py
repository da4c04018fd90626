from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from probewatch.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
    remove_spans,
)
from probewatch.llm.support.fm_index import FmIndex, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
    tokenize,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def brute_force_contamination(text, items):
    words = tokenize(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, tokenize(text, WORD_PATTERN)) for item_id, text in items
    ):
        width = min(len(item), 13)
        windows = {
            tuple(item[i : i + width]) for i in range(len(item) - width + 1) if item
        }
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in windows:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    item_ids = tuple(sorted(map(str, matched_ids - {None})))
    return (
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(1, 5), max_size=200),
    st.lists(st.integers(1, 5), min_size=1, max_size=4),
)
def test_fm_index_matches_linear_scan(symbols, phrase):
    alphabet, text = np.unique([*symbols, 0], return_inverse=True)
    assert suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:].tolist()
    )
    index = FmIndex(text, sample_every=5)
    length = np.array([len(phrase)])
    encoded_phrase = np.array(
        [
            alphabet.tolist().index(symbol) if symbol in alphabet else -1
            for symbol in phrase
        ]
    )
    (low,), (high,) = index.search(encoded_phrase, length, length)
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize(
    "rule", [ContaminationRule(), ContaminationRule(shard_bytes=900, block_bytes=700)]
)
def test_find_contamination_matches_brute_force(spark, rule):
    passages = [generate_text(f"item {seed}", 40).split() for seed in range(4)]
    items = [
        (item_id, " ".join(words))
        for item_id, words in zip((2, 10, 11, None), passages)
    ]
    items += [
        items[0],
        (3, items[0][1]),
        (4, "Three é words"),
        (5, None),
        (6, "?!"),
        (7, "a a a"),
    ]

    def make_excerpt(passage_index, start, stop):
        return ", ".join(passages[passage_index][start:stop]).upper()

    texts = [
        *EDGE_CASE_TEXTS,
        "three",
        "é words",
        "THREE-é-words",
        "three É words",
        "a " * 5_000,
    ]
    texts += [
        make_excerpt(0, 5, 17),
        make_excerpt(0, 5, 18),
        make_excerpt(3, 0, 40),
        make_excerpt(1, 0, 7),
        make_excerpt(1, 7, 14),
    ]
    texts += [
        f"{make_excerpt(1, 0, 13)} {'pad ' * n_padding}" for n_padding in (247, 248)
    ]
    texts += [
        f"{generate_text(0, 20_000)} {make_excerpt(0, 0, 20)} {make_excerpt(1, 3, 30)} x {make_excerpt(2, 9, 40)}"
    ]
    rows = [*enumerate(texts), (13, texts[13]), (None, texts[14])]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "spans", "found", "item_ids", "n_words"
    )
    result_rows = find_contamination(
        docs_df, create_benchmark_df(spark, items), rule
    ).collect()
    actual = Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated)
        for r in result_rows
    )
    assert actual == Counter(
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    )


def test_merges_and_removes_contaminated_spans(spark):
    benchmark_df = create_benchmark_df(spark, [(1, "b c"), (2, "c d"), (3, "e")])
    docs_df = create_documents_df(
        spark, [(1, "😀 b, c d e é (b c)"), (2, "e x"), (3, "clean"), (4, None)]
    )
    result_df = find_contamination(docs_df, benchmark_df).orderBy("doc_id")
    assert result_df.select("spans", remove_spans()).collect() == [
        ([(1, 4, 2, 10), (6, 2, 14, 17)], "😀  é ()"),
        ([(0, 1, 0, 1)], " x"),
        ([], "clean"),
        ([], None),
    ]


def test_drop_contaminated_evaluates_udf_once_without_shuffle(spark):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [(1, "clean"), (2, None), (3, "b c")]),
        "contaminated",
    )
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark, [(1, "b c")]))
    assert clean_df.collect() == docs_df.take(2)
    plan = clean_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    result_df = find_contamination(
        create_documents_df(spark, [(1, "a b")]), create_benchmark_df(spark, [])
    )
    assert result_df.collect() == [(1, "a b", 2, 0, [], [], False)]
