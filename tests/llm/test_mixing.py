import math
from collections import Counter

import pytest

from probewatch.llm.mixing import MixBudget, cyclic_weights, mix_sources, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    to_row_multiset,
    add_conflicting_columns,
    tokenize,
)

WEIGHTS_SCHEMA = "source string, weight double"


def create_corpus_df(spark, documents_per_source):
    sources = [
        source for source, count in documents_per_source.items() for _ in range(count)
    ]
    rows = [
        (doc_id, generate_text(doc_id, 10), source)
        for doc_id, source in enumerate(sources)
    ]
    return create_documents_df(spark, rows, "source string")


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs_df = create_corpus_df(
        spark, {None: 1, "b": 2, "😀": 1, "￮": 1, "B": 1, "": 1, "a": 1}
    )
    weights = dict(cyclic_weights(docs_df, (3, 1, 2)).collect())
    assert weights == {"": 3, "B": 1, "a": 2, "b": 3, "￮": 1, "😀": 2, None: 3}


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    docs_df = create_corpus_df(spark, {"a": 100, "b": 2_400, "c": 1_500, None: 2_000})
    plan = plan_mix(docs_df, cyclic_weights(docs_df, (3, 1, 2))).collect()
    targets = {"a": 2_000, "b": 18_000, "c": 30_000, None: 40_000}
    sampled_sizes = Counter()
    for row in plan:
        rate = row.target / row.source_size
        assert row.target == pytest.approx(targets[row.source])
        assert row.copies in (math.floor(rate), math.ceil(rate))
        sampled_sizes[row.source] += row.size * row.copies
    assert sampled_sizes == pytest.approx(targets, rel=0.04)


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs_df = add_conflicting_columns(
        create_corpus_df(spark, {"a": 30, "b": 200}), "size", "copies", "rate", "weight"
    )
    weights_df = cyclic_weights(docs_df, (3, 1))
    plan = plan_mix(docs_df, weights_df).collect()
    mixed_df = mix_sources(docs_df.repartition(7), weights_df)
    expected = Counter(
        (row.doc_id, copy, "mine") for row in plan for copy in range(row.copies)
    )
    assert to_row_multiset(mixed_df, "doc_id", "copy", "copies") == expected
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()
    assert plan_mix(docs_df, weights_df, MixBudget(seed=1)).collect() != plan


def test_edge_case_rows_and_weights(spark):
    rows = [
        (None, text, "a")
        for text in (*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 100_000))
    ]
    rows += [(1, None, "wordless"), (2, "x", "unlisted"), (3, "x", "negative")]
    weights = [
        ("a", 1.0),
        ("a", None),
        ("wordless", 5.0),
        ("negative", -1.0),
        ("absent", 9.0),
    ]
    docs_df = create_documents_df(spark, rows, "source string")
    plan_df = plan_mix(
        docs_df, spark.createDataFrame(weights, WEIGHTS_SCHEMA), MixBudget(share=9)
    )
    expected = Counter(
        (source, len(tokenize(text)), 2 * (source == "a")) for _, text, source in rows
    )
    assert to_row_multiset(plan_df, "source", "size", "copies") == expected


def test_empty_input(spark):
    empty_df = create_corpus_df(spark, {})
    assert mix_sources(empty_df, cyclic_weights(empty_df, (1,))).collect() == []
