from collections import Counter

import pytest

from probewatch.llm.near_dedup import (
    NearDuplicateRule,
    drop_near_duplicates,
    find_near_duplicates,
)
from probewatch.llm.support.linking import ChunkSize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    create_documents_df,
    replace_random_words,
    nulls_last_key,
    generate_text,
    similar,
    to_row_multiset,
    add_conflicting_columns,
    tokenize,
)


def brute_force_near_dedup(rows, width):
    rows = sorted(rows, key=lambda row: nulls_last_key(row[0]))
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (tokenize(text) for _, text in rows)
    ]
    return Counter(
        (doc_id, len(shingles), rows[root][0], doc_id == rows[root][0])
        for (doc_id, _), shingles, root in zip(
            rows, shingle_sets, find_connected_components(shingle_sets, similar)
        )
    )


def generate_edge_case_rows():
    base_text = generate_text("base", 120)
    boilerplate = generate_text("boilerplate", 70)
    long_text = generate_text("long", 30_000)
    distinct_words = [f"w{i}" for i in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one TWO",
        long_text,
        replace_random_words(long_text, 0, 200),
        long_text[:100_000],
    ]
    texts += [replace_random_words(base_text, seed, 1 + seed % 4) for seed in range(60)]
    texts += [f"{boilerplate} {generate_text(seed, 4 + seed)}" for seed in range(40)]
    texts += [
        " ".join(distinct_words[start : start + 100]) for start in range(0, 200, 9)
    ]
    texts += [" ".join(distinct_words[300:end]) for end in (353, 343, 334)]
    texts += [generate_text("copy", 30)] * 50
    rows = [((37 * i) % 1009, text) for i, text in enumerate(texts)]
    return [
        *rows,
        rows[30],
        (rows[31][0], "another text"),
        (None, texts[-1]),
        (None, "alone"),
    ]


@pytest.mark.parametrize("chunk", [ChunkSize(), ChunkSize(items=4)])
def test_find_near_duplicates_matches_brute_force(spark, chunk):
    rows = generate_edge_case_rows()
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "digest", "node", "kept", "row"
    )
    result_df = find_near_duplicates(docs_df, NearDuplicateRule(shingle_words=4), chunk)
    assert to_row_multiset(result_df) == brute_force_near_dedup(rows, 4)


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (4, text),
        (4, text),
        (9, replace_random_words(text, 0, 1)),
        (None, text),
        (9, "b"),
        (5, None),
        (6, ""),
    ]
    docs_df = add_conflicting_columns(create_documents_df(spark, rows), "digest", "key")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(4, text), (9, "b"), (5, None), (6, "")]
    assert to_row_multiset(deduped_df, "doc_id", "text", "key") == Counter(
        (*row, "mine") for row in expected
    )


def test_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
