"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the checkpointed output of the previous one. All stages but the last preserve
the document schema. See each stage's operator for how it handles malformed rows; documents with
null or empty text are dropped in the first stage.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from casetrack.llm.decontamination import drop_contaminated
from casetrack.llm.frames import checkpoint
from casetrack.llm.near_duplicates import drop_near_duplicates
from casetrack.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from casetrack.llm.quality import filter_by_quality
from casetrack.llm.queries import (
    END_ID,
    PACKING_VOCABULARY,
    SEQUENCE_TOKENS,
    load_vocabulary,
    read_table,
)
from casetrack.llm.secret_examples import generate_training_examples
from casetrack.llm.secret_scan import redact_secrets
from casetrack.llm.secret_tagger import SecretTagger
from casetrack.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on 5-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, without dropping any documents."""
    return redact_secrets(docs, SecretTagger.fit(generate_training_examples(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks of token IDs and assign each to a 2,048-token sequence."""
    vocabulary = load_vocabulary(spark, PACKING_VOCABULARY)
    return pack_pieces(
        tokenize_into_pieces(docs, vocabulary, SEQUENCE_TOKENS, END_ID), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write one row per sequence."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
