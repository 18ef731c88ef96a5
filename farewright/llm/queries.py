"""Corpus operators configured with production settings, exposed as functions of `(spark, data_dir)`.

`data_dir` holds one `<name>.parquet` per table: `documents` (doc_id, text, lang, source), `labels` (doc_id, quality,
toxic), `benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farewright.llm.decontamination import find_leaks
from farewright.llm.language import fit_language_model, identify_languages
from farewright.llm.main_text import extract_main_text
from farewright.llm.mixing import mix_sources
from farewright.llm.neighbours import nearest_neighbours
from farewright.llm.quality import classify_documents, fit_classifiers
from farewright.llm.rows import ID_ONLY, text_or_empty
from farewright.llm.sharding import assign_shards
from farewright.llm.simhash import near_duplicate_groups
from farewright.llm.substrings import remove_repeated_passages
from farewright.llm.token_counts import count_tokens
from farewright.sources.tables import read_table

LANGUAGE_FOLDS = 5
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_COPIES = 2
NEIGHBOURS = 20
QUERY_SPACING = 20
SHARDS = 24
REPEAT_WINDOW = 13
TOKENIZER_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/{name}.parquet")


def source_weight() -> Column:
    """Assign `SOURCE_WEIGHTS` round-robin to the sources, sorted by code point with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(F.lit(list(SOURCE_WEIGHTS)), source_index % len(SOURCE_WEIGHTS))


def classify_quality(
    docs: DataFrame, labels: DataFrame, keep: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Fit and apply the quality classifier. Documents have no URL, so `source` and `lang` serve as host and path."""
    return classify_documents(
        docs, fit_classifiers(docs, labels), F.col("source"), F.col("lang"), keep
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count, and closest match with its edit distance."""
    leaks = find_leaks(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    closest_match_exprs = [
        f"get(leaks, 0).{name} AS {name}"
        for name in ("item_id", "distance", "start", "stop")
    ]
    return leaks.selectExpr(
        "doc_id", "contaminated", "size(leaks) AS n_items", *closest_match_exprs
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training for evaluation."""
    held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % LANGUAGE_FOLDS == 0
    )
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    return identify_languages(
        docs,
        fit_language_model(docs.filter("NOT held_out")),
        keep=["doc_id", "held_out"],
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's acceptance flag and its quality and toxicity probabilities."""
    scored = classify_quality(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )
    return scored.selectExpr(
        "doc_id",
        "accepted AS keep",
        "score",
        "details.quality.posterior AS quality",
        "1 - details.toxic.posterior AS toxicity",
        "details.quality.host AS host_quality",
        "details.quality.path AS path_quality",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_SPACING == 0), NEIGHBOURS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text and count the blocks removed as duplicates within its host."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "BIGINT(length(text)) AS n_chars",
        "n_blocks",
        "n_repeated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, including repeats, for a mix 1.5 times the corpus size."""
    plan = mix_sources(
        read_corpus_table(spark, data_dir, "documents"),
        source_weight(),
        MIX_VOLUME,
        MAX_COPIES,
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "chance",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot by consistent hashing on its text. Shard sizes differ by at most one row."""
    text_bytes = text_or_empty().cast("binary")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        (F.length(text_bytes).cast("bigint") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    sharded = assign_shards(
        docs, SHARDS, key="text", keep=["doc_id", "size", "text_crc32"]
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "INT(NULL) AS grown_shard",
        "home_shard",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents and return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), REPEAT_WINDOW
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document. The model defaults to `TOKENIZER_FILE` in `$TOKENIZER_DIR`."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), model_path)
