import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from probewatch.llm import sharding
from probewatch.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    to_row_multiset,
    add_conflicting_columns,
)


def reference_karmarkar_karp(sizes, n_parts):
    partitions = [[size] + [0] * (n_parts - 1) for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda sums: max(sums) - min(sums))
        ascending, descending = sorted(partitions.pop()), sorted(
            partitions.pop(), reverse=True
        )
        partitions.append([a + b for a, b in zip(ascending, descending)])
    return sorted(partitions[0], reverse=True)


def test_differencing_matches_textbook_example():
    sizes = [8, 7, 6, 5, 4]
    assert np.bincount(partition_by_differencing(sizes, 2), sizes).tolist() == [16, 14]


@pytest.mark.parametrize("parts, count", [(1, 5), (2, 9), (5, 3), (5, 40), (24, 200)])
def test_differencing_matches_reference_karmarkar_karp(parts, count):
    sizes = random.Random(count).sample(range(1, 10**12), count)
    actual = np.bincount(partition_by_differencing(sizes, parts), sizes, parts)
    assert actual.tolist() == reference_karmarkar_karp(sizes, parts)


@pytest.mark.parametrize("cell_groups", [100, 20_000])
def test_shards_are_balanced_with_contiguous_slots_and_colocated_duplicates(
    spark, monkeypatch, cell_groups
):
    monkeypatch.setattr(sharding, "SLICE_ROWS", 50)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed % 97) for seed in range(1500)),
        generate_text(0, 5_000),
    ]
    rows = [
        *enumerate(texts + ["a very common text"] * 700),
        (3, "one"),
        (None, None),
        (None, None),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "group", "shard", "start", "place"
    )
    result_rows = assign_shards(docs_df, 6, cell_groups).collect()
    assert Counter((row.doc_id, row.text) for row in result_rows) == Counter(rows)

    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in result_rows:
        assert (row.size, row.group) == (len((row.text or "").encode()) + 8, "mine")
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text].add(row.shard)
    assert sorted(shard_sizes) == list(range(6))
    assert max(shard_sizes.values()) <= 1.002 * min(shard_sizes.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_sharding_is_deterministic_and_isolates_oversized_group(spark, tmp_path):
    docs_df = create_documents_df(
        spark,
        enumerate([generate_text(seed, 20) for seed in range(60)] + ["x" * 200] * 90),
    )
    columns = ("doc_id", "text", "shard", "slot")
    write_shards(assign_shards(docs_df, 4), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_row_multiset(stored_df, *columns) == to_row_multiset(
        assign_shards(docs_df.repartition(5), 4), *columns
    )
    assert to_row_multiset(stored_df.filter("shard = 0"), "text") == {("x" * 200,): 90}


def test_empty_input(spark):
    assert assign_shards(create_documents_df(spark, []), 24).collect() == []
