import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from probewatch.llm import line_dedup
from probewatch.llm.line_dedup import LineDedupRule, dedup_lines
from probewatch.llm.support.linking import ChunkSize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    create_documents_df,
    replace_random_words,
    nulls_last_key,
    generate_text,
    similar,
    add_conflicting_columns,
)
from tests.support.cost import shuffling_at_most


def get_shingles(line):
    line = line.strip().lower()
    return {line[i : i + 5] for i in range(max(len(line) - 4, 1))}


def brute_force_line_dedup(rows):
    distinct_rows = sorted(set(rows), key=lambda row: nulls_last_key(row[0]))
    lines = [
        (row, pos, line)
        for row in distinct_rows
        for pos, line in enumerate((row[1] or "").split("\n"))
        if line.strip()
    ]
    roots = find_connected_components(
        [get_shingles(line) for *_, line in lines], similar
    )
    duplicates = {lines[i][:2] for i, root in enumerate(roots) if i != root}
    for doc_id, text in rows:
        doc_lines = [] if text is None else text.split("\n")
        removed = tuple(
            pos for pos in range(len(doc_lines)) if ((doc_id, text), pos) in duplicates
        )
        deduped_text = "\n".join(
            line for pos, line in enumerate(doc_lines) if pos not in removed
        )
        yield doc_id, text and deduped_text, len(doc_lines), removed


@pytest.mark.parametrize("chunk", [ChunkSize(), ChunkSize(items=4)])
def test_dedup_lines_matches_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(line_dedup, "_BANDS_PER_PASS", 7)
    rng = random.Random(5)
    long_line = generate_text("long", 20_000)
    pool = [generate_text(seed, 2 + seed) for seed in range(40)] + [
        "",
        "  ",
        "ab",
        "AB ",
        "abc",
    ]
    pool += [replace_random_words(pool[38], seed, 1 + seed % 4) for seed in range(60)]
    pool += [f"{pool[12]} é {number}" for number in range(30)] + [pool[3]] * 60
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(pool, k=8)) for _ in range(45)),
        long_line,
        f"{long_line}!",
    ]
    texts.append(
        "\n".join(
            generate_text(-n, 9) if n % 2 else rng.choice(pool) for n in range(200)
        )
    )
    rows = [*enumerate(texts), (9, texts[9]), (None, f"{texts[10]}\nonly here\r\n")]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "lines", "places", "document", "n_lines"
    )
    result_rows = dedup_lines(docs_df, chunk=chunk).collect()
    assert {row.lines for row in result_rows} == {"mine"}
    actual = Counter(
        (r.doc_id, r.text, r.n_lines, tuple(r.removed_lines)) for r in result_rows
    )
    assert actual == Counter(brute_force_line_dedup(rows))


def test_shared_bands_form_buckets_keyed_by_min_node_id(spark):
    rule = LineDedupRule()
    base_text = generate_text("base", 30)
    lines = [
        *(replace_random_words(base_text, seed, 2) for seed in range(30)),
        *(generate_text(n, 9) for n in range(9)),
    ]
    donor_bins = line_dedup._donor_bins(rule.bands * rule.band_size)
    nodes_by_band = defaultdict(list)
    for i, band in enumerate(line_dedup._band_hashes(lines, rule, donor_bins).tolist()):
        nodes_by_band[band].append(i // rule.bands)
    expected = {
        (nodes[0], node)
        for nodes in nodes_by_band.values()
        if nodes[1:]
        for node in nodes
    }
    lines_df = spark.createDataFrame(list(enumerate(lines)), "node bigint, text string")
    assert sorted(
        map(tuple, line_dedup._find_lsh_buckets(lines_df, rule).collect())
    ) == sorted(expected)


def test_unique_bands_are_shuffled_once(new_session):
    spark = new_session({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rule = LineDedupRule()
    lines = [
        *(generate_text(seed, 30) for seed in range(1_000)),
        generate_text(7, 30).upper(),
    ]
    lines_df = spark.createDataFrame(list(enumerate(lines)), "node bigint, text string")
    with shuffling_at_most(spark, 1.1 * rule.bands * len(lines)):
        buckets_df = line_dedup._find_lsh_buckets(lines_df, rule)
    assert {(7, 7), (7, 1_000)} <= set(map(tuple, buckets_df.collect()))


def test_buckets_are_not_split_across_batches_or_tasks(new_session):
    spark = new_session({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    rule = LineDedupRule()
    base_text = generate_text("base", 30)
    lines = [
        replace_random_words(base_text, seed // 2, 2) + " " * (seed % 2)
        for seed in range(150)
    ]
    nodes = random.Random(3).sample(range(1_000), len(lines))
    donor_bins = line_dedup._donor_bins(rule.bands * rule.band_size)
    nodes_by_band = defaultdict(list)
    for i, band in enumerate(line_dedup._band_hashes(lines, rule, donor_bins).tolist()):
        nodes_by_band[band].append(nodes[i // rule.bands])
    expected = {
        (min(bucket), node)
        for bucket in nodes_by_band.values()
        if bucket[1:]
        for node in bucket
    }
    lines_df = spark.createDataFrame(
        list(zip(nodes, lines)), "node bigint, text string"
    )
    assert sorted(
        map(tuple, line_dedup._find_lsh_buckets(lines_df, rule).collect())
    ) == sorted(expected)


@pytest.mark.parametrize("length", [14, 54, 504])
def test_banding_finds_pairs_at_similarity_threshold(length):
    rule, rng = LineDedupRule(), random.Random(length)
    lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))
        for _ in range(2000)
    ]
    truncated = [line[: length - (length - 4) // 5] for line in lines]
    donor_bins = line_dedup._donor_bins(rule.bands * rule.band_size)
    hashes, truncated_hashes = (
        line_dedup._band_hashes(batch, rule, donor_bins) for batch in (lines, truncated)
    )
    assert (hashes == truncated_hashes).reshape(-1, rule.bands).any(
        axis=1
    ).mean() >= 0.99
    assert len(np.unique(hashes)) >= 0.999 * len(hashes)


def test_bitset_intersection_size_matches_shingle_overlap():
    rule = LineDedupRule()
    base_text = generate_text("base", 60)
    lines = [
        base_text,
        *(replace_random_words(base_text, seed, seed) for seed in range(1, 20)),
        "a",
        "aaaaaaaa",
        "é😀 É",
    ]
    bitsets = line_dedup._shingle_bitsets(
        [rule.normalized(line) for line in lines], rule.shingle_chars
    )
    for (left, left_bits), (right, right_bits) in product(
        zip(lines, bitsets), repeat=2
    ):
        assert (left_bits & right_bits).bit_count() == len(
            get_shingles(left) & get_shingles(right)
        )


def test_signature_is_independent_of_other_lines_in_batch():
    rule = LineDedupRule()
    lines = ["a", generate_text(1, 500), "abcdef", "😀", generate_text(2, 7)]
    donor_bins = line_dedup._donor_bins(rule.bands * rule.band_size)
    unbatched_hashes = np.concatenate(
        [line_dedup._band_hashes([line], rule, donor_bins) for line in lines]
    )
    np.testing.assert_array_equal(
        line_dedup._band_hashes(lines, rule, donor_bins), unbatched_hashes
    )


def test_keeps_lines_without_duplicate_candidates(spark):
    rows = [(1, "\n".join(generate_text(seed, 30) for seed in range(130)))]
    assert dedup_lines(create_documents_df(spark, rows)).collect() == [
        (*rows[0], 130, [])
    ]


def test_empty_input(spark):
    assert dedup_lines(create_documents_df(spark, [])).collect() == []
