"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from casetrack.session import create_literal_df

Row = tuple[int | None, str | None]

SYLLABLES = "an ble ción de ea ing ké lo mi nt on pü ra sh ti ung".split()
STOP_WORDS = "the of and to a in is that".split()
# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "arrival band bucket component_id document end kept length lot n_bytes n_tokens n_words offset "
    "range row row_hash row_id score secrets sequence_id shard size slot spans start"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with stop words."""
    rng, parts = random.Random(seed), []
    for _ in range(num_words):
        pseudo_word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(STOP_WORDS) if rng.random() < 0.25 else pseudo_word
        word = word.capitalize() if rng.random() < 0.1 else word
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0])
    return "".join(parts).rstrip()


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        new_word = f"w{rng.randrange(10**6)}"
        words[pos : pos + 1] = rng.choice(
            [[new_word], [new_word, words[pos]], [] if pos else [new_word]]
        )
    return " ".join(words)


def edge_case_rows() -> list[Row]:
    """Return null, blank and very long texts, duplicate rows, and duplicate or null IDs."""
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\r\n\x0b\x0c "),
        (-2, "One"),
        (
            -1,
            "İ ǅ ß \xa0 \N{LINE SEPARATOR} \x00 \x1c \x85 😀 e\N{COMBINING ACUTE ACCENT}",
        ),
        (2**62, generate_text(900, 30_000)),
        (9001, generate_text(901, 120)),
        (9001, generate_text(901, 120)),
        (9002, generate_text(902, 130)),
        (9002, generate_text(903, 140)),
        (None, generate_text(904, 150)),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: Sequence[Row], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with null metadata and columns that clash with internal names."""
    extra_cols = {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b c"]}
    null_cols = {name: lit(None).cast("string") for name in ("lang", "source")}
    df = create_literal_df(spark, rows, "doc_id bigint, text string")
    return df.repartition(num_partitions).withColumns(null_cols | extra_cols)


def write_tables(spark: SparkSession, folder, rows: Sequence[Row], items=()) -> str:
    """Write `rows` as the `documents` table and `items` as `benchmark`, and return the folder."""
    make_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = create_literal_df(spark, items, "item_id bigint, text string")
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def read_sample_rows(
    spark: SparkSession, folder, table: str = "documents"
) -> list[Row]:
    """Read a sample table as a list of (id, text) tuples."""
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    return [tuple(row) for row in df.select(df.columns[0], "text").collect()]
