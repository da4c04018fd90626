"""Integration tests that run the corpus queries and pipeline against a data directory."""

from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from probewatch.llm import queries, statements
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.nearest_vectors, statements.NEAREST_VECTORS_SQL),
        (queries.near_duplicate_documents, statements.NEAR_DUPLICATE_DOCUMENTS_SQL),
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["vectors", "near duplicates", "contamination"],
)
def test_query_matches_reference_sql(spark, data_root, query, statement):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as conn:
        for table in queries.TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        assert_same_rows(
            query(spark, str(data_dir)), conn.sql(statement).to_arrow_table()
        )


def test_language_id_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "lang"
    )
    held_out_df = (
        queries.document_languages(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    is_correct = [row.lang_pred == row.lang for row in held_out_df.collect()]
    assert len(is_correct) > 200 and sum(is_correct) >= 0.98 * len(is_correct)


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    benchmark_text = generate_text("item", 30)
    clean_rows = [
        (i, generate_text(i, 150, lang), lang, "web")
        for i, lang in enumerate(["ka", "ve"] * 15)
    ]
    clean_rows += [
        (30, generate_text(30, 150), None, None),
        (None, generate_text(31, 50_000), "ka", "web"),
    ]
    bad_rows_by_stage = {
        "language_id": [
            (40, None, "ka", "web"),
            (41, "", None, None),
            (42, "4 2", "ka", "web"),
        ],
        "near_dedup": [
            clean_rows[0],
            (50, *clean_rows[1][1:]),
            (51, replace_random_words(clean_rows[2][1], 0, 1), "ka", "b"),
        ],
        "decontamination": [
            (60, f"{generate_text(60, 100)} {benchmark_text}", "ka", "web")
        ],
    }
    spark.createDataFrame(
        [(1, benchmark_text)], queries.TABLE_SCHEMAS["benchmark"]
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    remaining = Counter(clean_rows + sum(bad_rows_by_stage.values(), []))
    input_df = create_documents_df(
        spark, remaining.elements(), "lang string, source string"
    )
    docs_df = add_conflicting_columns(
        input_df, "score", "kept", "contaminated", "copy", "copies"
    )
    columns = docs_df.columns

    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        actual = Counter(row[:4] for row in docs_df.collect())
        assert docs_df.columns == columns + ["size", "shard", "slot"] * (
            name == "sharding"
        )
        if name == "mixing":
            assert set(actual) == set(clean_rows) and set(actual.values()) == {1, 2}
        else:
            assert actual == remaining - Counter(bad_rows_by_stage.get(name, []))
        remaining = actual


def test_pipeline_with_empty_input(spark, tmp_path):
    for table in ("documents", "benchmark"):
        empty_df = spark.createDataFrame([], queries.TABLE_SCHEMAS[table])
        empty_df.write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
