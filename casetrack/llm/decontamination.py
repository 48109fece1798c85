"""Detect benchmark passages in training documents using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles. A document span that contains enough of
them must contain one of the window's prefix shingles, the few that are rarest in the corpus. Only
prefix shingles are joined with the documents. Each hit aligns the window with a candidate span.
Length and position filters prune most candidates, and the rest are verified word by word.
"""

from collections.abc import Iterator, Mapping
from fractions import Fraction
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    exists,
    explode,
    expr,
    greatest,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from casetrack.llm.arrays import (
    chain,
    lengths_to_segment_ids,
    concat_ranges,
    rolling_reduce,
)
from casetrack.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    checkpoint,
    select_id_and_text,
    merge_spans,
    array_or_empty,
    row_key_columns,
    total_span_length,
    text_or_empty,
    exclude_rows,
)
from casetrack.llm.sieve import BloomFilter
from casetrack.llm.texts import ALPHANUMERIC, Words, iter_document_blocks, with_columns

WINDOW_WORDS = 13
SHINGLE_WORDS = 4
MIN_OVERLAP_RATIO = Fraction(1, 20)
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_SHINGLE_HIT_SCHEMA = pa.schema(
    dict(shingle=pa.int64(), at=pa.int64(), lead=pa.int64(), around=pa.binary())
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    containment: Fraction = Fraction(1),
    min_overlap_ratio: Fraction = MIN_OVERLAP_RATIO,
) -> DataFrame:
    """Report each document's overlap with the benchmark.

    The output columns are `doc_id`, `n_words`, the matched `spans` as word offsets, `n_hit`,
    `item_ids` and `contaminated`.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    `window_size` consecutive words of an item's `text`, or all words of a shorter item. It matches
    where a document has at least the `containment` fraction of its shingles at the same relative
    positions; the default requires an exact match. A document is contaminated if it has a match
    and matches cover at least `min_overlap_ratio` of its words.

    Null and empty texts have no words in either input, and long texts are not truncated. Duplicate
    items count once, and items with a null `item_id` can match but are omitted from `item_ids`.
    Duplicate documents and documents with null ids each get a row. An empty benchmark matches
    nothing, an empty corpus returns no rows, and extra columns are ignored.
    """
    return _build_contamination_report(
        documents, benchmark, window_size, containment, min_overlap_ratio
    ).drop(*ROW_KEY)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    containment: Fraction = Fraction(1),
    min_overlap_ratio: Fraction = MIN_OVERLAP_RATIO,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns."""
    report = _build_contamination_report(
        documents, benchmark, window_size, containment, min_overlap_ratio
    )
    return exclude_rows(
        documents, checkpoint(report.where("contaminated").select(ROW_KEY))
    )


def _build_contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int,
    containment: Fraction,
    min_overlap_ratio: Fraction,
) -> DataFrame:
    if window_size < 1 or not 0 < containment <= 1:
        raise ValueError(
            "a window needs a word, and containment must be above 0 and at most 1"
        )
    texts = select_id_and_text(documents).select("doc_id", *row_key_columns(), "text")
    item_windows = _extract_benchmark_windows(benchmark, window_size)
    shingles = checkpoint(
        _extract_window_shingles(item_windows.select("window").distinct())
    )
    longest = dict(shingles.groupBy("width").agg(F.max("size")).collect())
    prefixes = checkpoint(
        _select_prefix_shingles(
            shingles, _count_shingle_frequencies(texts, shingles, longest), containment
        )
    )
    shingle_hits = checkpoint(
        texts.mapInArrow(
            partial(_scan_shingle_hits, BloomFilter(prefixes, "shingle"), longest),
            f"doc_id bigint, {ROW_KEY_SCHEMA}, n_words bigint, "
            "shingle bigint, at bigint, lead bigint, around binary",
        )
    )
    matches = checkpoint(_find_window_occurrences(shingle_hits, prefixes))
    matched_items = (
        matches.select(*ROW_KEY, "window")
        .distinct()
        .join(item_windows, "window")
        .groupBy(ROW_KEY)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    n_hit = col("n_hit")
    meets_threshold = (
        n_hit * min_overlap_ratio.denominator
        >= col("n_words") * min_overlap_ratio.numerator
    )
    return (
        shingle_hits.where(col("shingle").isNull())
        .select("doc_id", *ROW_KEY, "n_words")
        .join(merge_spans(matches).join(matched_items, ROW_KEY), ROW_KEY, "left")
        .withColumns(
            {"spans": array_or_empty("spans"), "item_ids": array_or_empty("item_ids")}
        )
        .withColumn("n_hit", total_span_length("spans"))
        .withColumn("contaminated", (n_hit > 0) & meets_threshold)
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(
        translate(text, ascii_uppercase, ascii_lowercase), lit(WORD_PATTERN), 0
    )


def _extract_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return the distinct (`item_id`, `window`) pairs, each window as space-separated words."""
    starts = sequence(lit(1), greatest(F.size("words") - window_size + 1, lit(1)))
    windows = transform(
        starts, lambda start: array_join(F.slice("words", start, window_size), " ")
    )
    return (
        benchmark.select("item_id", _words(text_or_empty()).alias("words"))
        .select("item_id", explode(windows).alias("window"))
        .where(col("window") != "")
        .distinct()
    )


def _extract_window_shingles(windows: DataFrame) -> DataFrame:
    schema = "window string, size bigint, width bigint, offset bigint, shingle bigint"
    return windows.withColumn("text", col("window")).mapInArrow(
        _shingle_window_batches, schema
    )


def _count_shingle_frequencies(
    texts: DataFrame, shingles: DataFrame, longest: Mapping[int, int]
) -> DataFrame:
    """Count the corpus frequency of each benchmark shingle that appears in the corpus."""
    count_fn = partial(_count, BloomFilter(shingles, "shingle"), list(longest))
    partial_counts = texts.select("text").mapInArrow(
        count_fn, "shingle bigint, frequency bigint"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, containment: Fraction
) -> DataFrame:
    """Select each window's `spare` + 1 rarest shingles, where a match may miss up to `spare`."""
    mismatch_ratio = 1 - containment
    max_mismatches = expr(
        f"(size - width + 1) * {mismatch_ratio.numerator} DIV {mismatch_ratio.denominator}"
    )
    by_frequency = Window.partitionBy("window").orderBy(
        zeroifnull("frequency"), "shingle", "offset"
    )
    return (
        shingles.join(frequencies, "shingle", "left")
        .withColumns({"spare": max_mismatches, "rank": row_number().over(by_frequency)})
        .where(col("rank") <= col("spare") + 1)
        .drop("frequency", "rank")
    )


def _find_window_occurrences(shingle_hits: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each matched `window` with its `start` and `end` word offsets in the document."""
    start = col("at") - col("offset")
    size = col("size")
    width = col("width")
    context_words = regexp_extract_all(
        col("around").cast("string"), lit(WORD_PATTERN), 0
    )
    candidate_words = F.slice(context_words, col("lead") - col("offset") + 1, size)

    def is_match(pair: Column) -> Column:
        def is_mismatch(position: Column) -> Column:
            return F.slice(pair.stretch, position, width) != F.slice(
                pair.words, position, width
            )

        num_mismatches = F.size(
            F.filter(sequence(lit(1), size - width + 1), is_mismatch)
        )
        return (pair.stretch == pair.words) | (col("spare") > 0) & (
            num_mismatches <= col("spare")
        )

    pair = struct(candidate_words.alias("stretch"), split("window", " ").alias("words"))
    in_bounds = (size <= col("n_words")) & start.between(0, col("n_words") - size)
    return (
        shingle_hits.join(prefixes, "shingle")
        .where(when(in_bounds, exists(array(pair), is_match)))
        .select(*ROW_KEY, "window", start.alias("start"), (start + size).alias("end"))
    )


def _shingle_window_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_document_blocks(batches):
        words = texts.words(ALPHANUMERIC)
        hashes = words.hashes()
        widths = np.minimum(words.counts, SHINGLE_WORDS)
        for width in np.unique(widths):
            shingle_counts = np.where(widths == width, words.counts - width + 1, 0)
            row_idx = lengths_to_segment_ids(shingle_counts)
            offset = concat_ranges(0, shingle_counts)
            yield with_columns(
                rows.take(row_idx),
                size=words.counts[row_idx],
                width=widths[row_idx],
                offset=offset,
                shingle=rolling_reduce(chain, hashes, width)[
                    words.bounds[row_idx] + offset
                ].view(np.int64),
            )


def _filter_shingles(
    words: Words, sieve: BloomFilter, widths: list[int]
) -> Iterator[tuple]:
    """Yield each width with the row indices, word positions and hashes of its Bloom filter hits."""
    hashes = words.hashes()
    for width in widths:
        shingles = rolling_reduce(chain, hashes, width)
        positions = sieve.passing(shingles)
        row_idx = np.searchsorted(words.bounds, positions, "right") - 1
        in_bounds = positions + width <= words.bounds[row_idx + 1]
        yield width, row_idx[in_bounds], positions[in_bounds], shingles[
            positions[in_bounds]
        ].view(np.int64)


def _count(
    sieve: BloomFilter, widths: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_document_blocks(batches):
        for *_, shingles in _filter_shingles(
            texts.lowered().words(ALPHANUMERIC), sieve, widths
        ):
            yield pa.record_batch(
                list(np.unique_counts(shingles)), ["shingle", "frequency"]
            )


def _scan_shingle_hits(
    sieve: BloomFilter, longest: Mapping[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row with a null shingle per document, plus one row per candidate prefix shingle.

    The `around` column holds the shingle's context, which starts `lead` words before it and covers
    any window that contains it.
    """
    for rows, texts in iter_document_blocks(batches):
        words = texts.lowered().words(ALPHANUMERIC)
        rows = with_columns(rows, n_words=words.counts)
        yield with_columns(
            rows, **{f.name: pa.nulls(len(rows), f.type) for f in _SHINGLE_HIT_SCHEMA}
        )
        for width, row_idx, positions, shingles in _filter_shingles(
            words, sieve, list(longest)
        ):
            first_word = np.maximum(
                positions + width - longest[width], words.bounds[row_idx]
            )
            last_word = (
                np.minimum(positions + longest[width], words.bounds[row_idx + 1]) - 1
            )
            contexts = [
                words.texts.raw[start:end]
                for start, end in zip(words.starts[first_word], words.ends[last_word])
            ]
            yield with_columns(
                rows.take(row_idx),
                shingle=shingles,
                at=positions - words.bounds[row_idx],
                lead=positions - first_word,
                around=pa.array(contexts, pa.binary()),
            )
