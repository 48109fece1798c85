"""Predefined queries that run each operator over the full `documents` table in a directory.

They return digests instead of texts and ids, so that two runs can be compared cheaply.
"""

import os
from fractions import Fraction
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from casetrack.llm.decontamination import find_contamination
from casetrack.llm.encoders import Vocabulary
from casetrack.llm.frames import total_span_length, text_or_empty
from casetrack.llm.language_model import train_language_model
from casetrack.llm.license_scan import find_licenses, distinct_labels
from casetrack.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from casetrack.llm.packing import tokenize_into_pieces, pack_pieces
from casetrack.llm.quality import assess_quality
from casetrack.llm.repeats import remove_repeated_substrings
from casetrack.llm.secret_examples import generate_training_examples
from casetrack.llm.secret_patterns import PATTERNS
from casetrack.llm.secret_scan import find_secrets
from casetrack.llm.secret_tagger import SecretTagger
from casetrack.llm.sharding import assign_shards, record_size
from casetrack.llm.token_counts import count_tokens
from casetrack.sources.files import HadoopFiles
from casetrack.sources.scratch import scratch_path

FOLDS, HELD_OUT_FOLD = 5, 1
NEAR_DUPLICATE_CONFIG = SimilarityConfig(words=4, similarity=Fraction(85, 100))
PACKING_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
COUNTING_VOCABULARY = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
NUM_SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, such as `documents` or `benchmark`, from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(
    spark: SparkSession, name: str, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load a vocabulary file from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return Vocabulary(spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 400-byte passages repeated in the corpus and summarize removals per document."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_span_length("spans").alias("n_removed"),
        _count("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark, and which items it matches."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on the corpus, holding out one fifth."""
    documents = read_table(spark, data_dir, "documents")
    model_dir = scratch_path(spark, "model")
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    is_held_out = fold.eqNullSafe(HELD_OUT_FOLD)
    model = train_language_model(documents.where(~is_held_out), model_dir)
    HadoopFiles(spark, model_dir).remove_on_exit(model_dir)
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.summary.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs that share at least 85% of their 4-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's secret spans using the patterns and a tagger fitted to the corpus."""
    documents = read_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_secrets(
        documents, SecretTagger.fit(generate_training_examples(documents))
    ).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in PATTERNS),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts and whether it passes the quality rules."""
    fails_base_rules = arrays_overlap("failed_rules", lit(["too_short", "repetitive"]))
    return assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        fails_base_rules.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document mentions and where the three literal phrases match."""
    phrase_matches = F.filter("matches", lambda match: match.form == "phrase")
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _count(phrase_matches).alias("n_base"),
        array_min(phrase_matches.start).alias("first_word"),
        array_max(phrase_matches.start).alias("last_word"),
        array_join(distinct_labels(phrase_matches), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return each piece's placement."""
    vocabulary = load_vocabulary(spark, PACKING_VOCABULARY)
    documents = read_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(documents, vocabulary, SEQUENCE_TOKENS, END_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, in `doc_id` order, to 24 shards of nearly equal byte size."""
    sizes_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        record_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
    )
    assignments_df = assign_shards(sizes_df, NUM_SHARDS, col("size"))
    return assignments_df.withColumn("grown_shard", lit(None).cast("int"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over a 4,096-token context window."""
    vocabulary = load_vocabulary(spark, COUNTING_VOCABULARY)
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def _count(items: Column | str) -> Column:
    return size(items).cast("bigint")
