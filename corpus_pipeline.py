"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the folder with the tables `documents`, `labels` and
`benchmark`, and processes the full output of the previous stage. All stages but the last preserve their input
columns, regardless of column names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from farewright.llm import queries
from farewright.llm.decontamination import drop_contaminated
from farewright.llm.mixing import mixed_corpus
from farewright.llm.rows import pack_passthrough
from farewright.llm.sharding import assign_shards
from farewright.llm.simhash import drop_near_duplicates
from farewright.sources.scratch import create_scratch_folder, temporary_scratch
from farewright.sources.tables import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects: text that is low quality, toxic, null or has no words.

    A null source or language is treated as a regular site value, and duplicate rows get the same classification.
    """
    packed_df = docs.select(
        "doc_id",
        "text",
        "source",
        "lang",
        pack_passthrough(docs, docs.columns).alias("whole_row"),
    )
    classified_df = queries.classify_quality(
        packed_df,
        queries.read_corpus_table(spark, sf_dir, "labels"),
        keep=["whole_row"],
    )
    return classified_df.filter("accepted").select("whole_row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id (nulls last) per SimHash group. Texts with no words form one group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or near match of a benchmark item. Rows with null text are kept."""
    return drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Copies keep their id."""
    return mixed_corpus(
        docs,
        queries.source_weight(),
        volume=queries.MIX_VOLUME,
        max_copies=queries.MAX_COPIES,
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the `shard`, `slot` and `home_shard` columns. Copies of a document share the same key."""
    return assign_shards(docs, queries.SHARDS, keep=docs.columns)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Between stages, the corpus is stored as Parquet in the shared scratch folder."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        output_path = f"{create_scratch_folder(spark, name)}/documents"
        with temporary_scratch():
            docs = write_table(stage(spark, docs, sf_dir), output_path)
    return STAGES[-1][1](spark, docs, sf_dir)
