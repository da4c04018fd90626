"""Queries that run the corpus operators on a data directory. Each takes `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    transform,
)

from probewatch.llm.decontamination import find_contamination
from probewatch.llm.katz import fit_and_score
from probewatch.llm.language_id import fit_language_model, identify_languages
from probewatch.llm.line_dedup import dedup_lines
from probewatch.llm.mixing import cyclic_weights, plan_mix
from probewatch.llm.near_dedup import NearDuplicateRule, find_near_duplicates
from probewatch.llm.secrets import BASE_RULES, SecretLedger
from probewatch.llm.sharding import assign_shards
from probewatch.llm.support.frames import or_empty
from probewatch.llm.top_k import quantize_embeddings, top_k
from probewatch.llm.warc import WebArchive, base32
from probewatch.storage.scratch import create_scratch_folder

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

SOURCE_WEIGHTS = (3, 1, 2)
SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or directory) with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors by inner product for each `vec_id` divisible by 50."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read them back and return each record's metadata."""
    archive = WebArchive(spark, create_scratch_folder(spark))
    archive.add_pages(read_table(spark, data_dir, "pages"))
    return (
        archive.pages()
        .withColumn("sha1", sha1("payload"))
        .select(
            "page_id",
            octet_length("payload").cast("bigint").alias("payload_bytes"),
            base32(col("sha1")).alias("payload_digest"),
            "record_type",
            "refers_to",
            octet_length("record").cast("bigint").alias("record_bytes"),
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on 90% of the documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, folds=10)
    model, scores = fit_and_score(documents, ~held_out, create_scratch_folder(spark))
    train_tokens = lit(model.statistics.tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component of near duplicates, by shingles of four words."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicates(documents, NearDuplicateRule(shingle_words=4))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus."""
    cleaned = dedup_lines(read_table(spark, data_dir, "documents"))
    n_removed = size("removed_lines").cast("bigint").alias("n_removed")
    return cleaned.select("doc_id", "n_lines", n_removed, "removed_lines", "text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, folds=4)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", size("lang_spans").alias("n_spans")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a weighted mix of 1.5x the corpus size."""
    documents = read_table(spark, data_dir, "documents")
    plan = plan_mix(documents, cyclic_weights(documents, SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the base rule findings."""
    ledger = SecretLedger(spark, create_scratch_folder(spark))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return ledger.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    documents = read_table(spark, data_dir, "documents")
    with_checksum = documents.withColumn(
        "text_crc32", crc32(or_empty("text").cast("binary"))
    )
    return assign_shards(with_checksum, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _is_in_fold(fold: int, folds: int) -> Column:
    """Return a `held_out` flag: whether `crc32(doc_id) % folds == fold`, false for null ids."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(fold).alias("held_out")
