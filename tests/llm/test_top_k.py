import math
import random
from collections import Counter

import pytest

from probewatch.llm.top_k import quantize_embeddings, top_k
from tests.llm.corpus import to_row_multiset, add_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(rows, k):
    valid_vectors = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = Counter()
    for query_id, query in valid_vectors:
        if query_id % 10 == 0:
            exact_scores = (
                (sum(a * b for a, b in zip(query, v)), i)
                for i, v in valid_vectors
                if i != query_id
            )
            top_matches = sorted(
                (-min(max(score, -(2**63)), 2**63 - 1), i) for score, i in exact_scores
            )[:k]
            results.update(
                (query_id, rank, i, -score)
                for rank, (score, i) in enumerate(top_matches, 1)
            )
    return results


def search(spark, rows, **options):
    embeddings_df = add_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "vector", "score", "rank", "query"
    )
    vectors_df = quantize_embeddings(embeddings_df)
    return to_row_multiset(
        top_k(vectors_df.filter("vec_id % 10 = 0"), vectors_df, **options)
    )


@pytest.mark.parametrize("options", [{}, {"bin_bits": 4, "block_bytes": 1600}])
def test_matches_brute_force_with_ties_and_edge_case_vectors(spark, options):
    rng = random.Random(3)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(-20, 60)]
    rows += [(i, [0.9] * 6) for i in range(60, 100)]
    rows += [
        (100, None),
        (110, [1.0, None]),
        (120, [math.nan]),
        (130, [-math.inf]),
        (None, [9.0]),
    ]
    rows += [
        (140, []),
        (150, [0.0] * 6),
        (160, [0.5]),
        (161, [0.7] * 9),
        rows[20],
        rows[85],
    ]
    assert search(spark, rows, **options) == brute_force_top_k(rows, 5)


def test_scores_are_exact_beyond_double_precision_and_saturate_on_int64_overflow(spark):
    rows = [(0, [2.0**22, 1 / 256]), *((i, [2.0**22, i / 256]) for i in range(1, 8))]
    rows += [(8, [2.0**40, 0.0]), (9, [-(2.0**40), 0.0])]
    assert search(spark, rows, k=3, bin_bits=16) == brute_force_top_k(rows, 3)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_than_k_candidates(spark, count):
    rows = [(i, [-0.5 * i + 0.25]) for i in range(count)]
    assert search(spark, rows) == brute_force_top_k(rows, 5)
