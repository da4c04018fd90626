"""Pipeline that turns raw documents into training shards.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
preserve the input columns, and the last one also adds `size`, `shard` and `slot`.
"""

from pyspark.sql import DataFrame, SparkSession

from probewatch.llm.decontamination import drop_contaminated
from probewatch.llm.language_id import fit_language_model, filter_by_language
from probewatch.llm.mixing import cyclic_weights, mix_sources
from probewatch.llm.near_dedup import drop_near_duplicates
from probewatch.llm.queries import SHARDS, SOURCE_WEIGHTS, read_table
from probewatch.llm.sharding import assign_shards
from probewatch.llm.support.frames import AliasedInput
from probewatch.storage.scratch import RollingTable


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which a single language accounts for at least half of the text.

    The model is fitted on the documents' labels. Texts that are null, empty or contain no letters
    are dropped. Unlabeled documents can pass, but if no document is labeled, the model has no
    languages and all rows are dropped.
    """
    return filter_by_language(docs, fit_language_model(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null ids sort last. Texts without words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target weight."""
    aliased = AliasedInput(docs, "doc_id", "source", "text")
    return aliased.restore(
        mix_sources(aliased.rows, cyclic_weights(docs, SOURCE_WEIGHTS))
    )


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a slot in one of 24 shards balanced by byte size."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingTable()
    for _, stage in STAGES:
        docs = checkpoint.save(stage(spark, docs, sf_dir))
    return docs
