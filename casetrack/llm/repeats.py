"""Exact substring deduplication of a corpus using a depth-limited radix sort of its suffixes.

Suffixes are sorted only on their first `window` bytes, so the remaining ties are exactly the
repeated windows. One row per suffix would be many times the size of the corpus. The first pass
therefore buckets suffixes by an anchor (a minimizer hash) that identical windows always share and
adjacent windows usually share, so about a hundred suffixes are shuffled as one piece of text. A
piece alone in its bucket needs no further work. A bucket too large for one task is deduplicated
and, if still too large, split again using a finer anchor. Buckets are then sorted on their raw
bytes, so hash collisions cannot cause false matches.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    col,
    collect_set,
    count,
    inline,
    lit,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from casetrack.llm.arrays import (
    slice_by_size,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
)
from casetrack.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    checkpoint,
    select_id_and_text,
    merge_spans,
    array_or_empty,
    row_key_columns,
)
from casetrack.llm.suffixes import find_anchored_runs, find_duplicate_suffixes
from casetrack.llm.texts import Texts, iter_document_blocks, with_columns

WINDOW_BYTES = 400
BUCKET_BYTES = 1 << 17
SORT_BLOCK_BYTES = 1 << 18
FAN_OUT = 10

_PIECE_COLUMNS = [*ROW_KEY, "start", "bucket", "text"]


def remove_repeated_substrings(
    documents: DataFrame, window: int = WINDOW_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed byte `spans` and the remaining `kept` bytes per row.

    A byte is removed if it lies in a `window`-byte UTF-8 sequence that also occurs elsewhere, in
    the same document or another. All occurrences are removed, so a duplicate row of at least that
    length ends up empty. A span boundary can split a character, which is why `kept` is binary. Null
    text is treated as empty, and long texts are not truncated. Null and duplicate ids get no special
    handling, empty input gives empty output, and other columns are ignored. `bucket_bytes` bounds
    per-task memory and does not affect the result.
    """
    if window < 1:
        raise ValueError("the window must hold at least one byte")
    texts = select_id_and_text(documents).select(
        "doc_id", *row_key_columns(), col("text").cast("binary")
    )
    spans = checkpoint(
        merge_spans(_find_repeated_spans(texts.drop("doc_id"), window, bucket_bytes))
    )
    return (
        # Avoid a broadcast join: spans grow with the corpus but compress well enough to look small.
        texts.join(spans.hint("shuffle_hash"), ROW_KEY, "left")
        .withColumns(
            {
                "n_bytes": F.length("text").cast("bigint"),
                "spans": array_or_empty("spans"),
            }
        )
        .select("doc_id", "n_bytes", "spans", _text_outside_spans().alias("kept"))
    )


def _find_repeated_spans(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the repeated windows."""
    reach = window - window // 5
    full_texts = texts.withColumn("start", lit(0).cast("bigint"))
    pieces = checkpoint(
        _attach_piece_text(
            _shared(_split_into_buckets(full_texts, window, reach, with_text=False)),
            texts,
        )
    )
    within_limit = col("load") <= bucket_bytes
    sortable_dfs = [pieces.where(within_limit)]
    duplicate_span_dfs = []
    while not (oversized := pieces.where(~within_limit)).isEmpty():
        distinct_pieces, duplicate_spans = _deduplicate_pieces(oversized)
        duplicate_span_dfs.append(duplicate_spans)
        is_final = within_limit | lit(reach == 1)
        sortable_dfs.append(distinct_pieces.where(is_final))
        if (oversized := distinct_pieces.where(~is_final)).isEmpty():
            break
        reach = max(1, reach // FAN_OUT)
        pieces = checkpoint(
            _shared(_split_into_buckets(oversized, window, reach, with_text=True))
        )
        sortable_dfs.append(pieces.where(within_limit))
    repeated_spans = (
        reduce(DataFrame.union, (df.select(_PIECE_COLUMNS) for df in sortable_dfs))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_find_repeats_in_buckets, window),
            f"{ROW_KEY_SCHEMA}, start bigint, end bigint",
        )
    )
    # A piece representing duplicates has a null position; the duplicates' own spans already cover it.
    return reduce(DataFrame.unionByName, duplicate_span_dfs, repeated_spans).dropna(
        subset="start"
    )


def _split_into_buckets(
    texts: DataFrame, window: int, reach: int, with_text: bool
) -> DataFrame:
    """Split texts into pieces such that all windows of a piece belong to the same `bucket`."""
    schema = f"{ROW_KEY_SCHEMA}, start bigint, length int, bucket bigint, sightings int"
    emit_pieces = partial(_emit_anchored_pieces, window, reach, with_text)
    input_df = texts.select(*ROW_KEY, "start", "text")
    return checkpoint(
        input_df.mapInArrow(
            emit_pieces, f"{schema}, text binary" if with_text else schema
        )
    )


def _shared(pieces: DataFrame) -> DataFrame:
    """Keep pieces whose anchor occurs more than once, adding the bucket size in bytes as `load`."""
    buckets = (
        pieces.groupBy("bucket")
        .agg(F.sum("sightings").alias("sightings"), F.sum("length").alias("load"))
        .where(col("sightings") > 1)
    )
    # With both sides checkpointed, adaptive query execution can split skewed join partitions.
    return pieces.join(checkpoint(buckets.drop("sightings")), "bucket").drop(
        "sightings"
    )


def _attach_piece_text(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each piece's `text`. Duplicate rows each get one full set of pieces."""
    locations = collect_set(struct("start", "length", "bucket", "load"))
    return (
        texts.join(pieces.groupBy(ROW_KEY).agg(locations.alias("places")), ROW_KEY)
        .select(*ROW_KEY, inline(transform("places", _with_substring)))
        .drop("length")
    )


def _with_substring(place: Column) -> Column:
    return place.withField("text", substring("text", place.start + 1, place.length))


def _deduplicate_pieces(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct pieces with their recomputed `load`, and the spans of all duplicates.

    A piece that represents several duplicates has a null position but can still match other pieces.
    """
    is_unique = count("*") == 1
    location_columns = (
        when(is_unique, F.min(name)).alias(name) for name in (*ROW_KEY, "start")
    )
    distinct_pieces = checkpoint(
        pieces.groupBy("bucket", "text").agg(*location_columns)
    )
    duplicates = pieces.join(
        distinct_pieces.where(col("start").isNull()), "text", "left_semi"
    )
    end = col("start") + F.length("text")
    bucket_sizes = checkpoint(
        distinct_pieces.groupBy("bucket").agg(F.sum(F.length("text")).alias("load"))
    )
    spans = checkpoint(duplicates.select(*ROW_KEY, "start", end.alias("end")))
    return distinct_pieces.join(bucket_sizes, "bucket"), spans


def _text_outside_spans() -> Column:
    starts = array_prepend("spans.end", lit(0).cast("bigint"))
    ends = array_append("spans.start", col("n_bytes"))
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substring("text", start + 1, end - start).cast("string"),
    )
    return array_join(parts, "").cast("binary")


def _emit_anchored_pieces(
    window: int, reach: int, with_text: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_document_blocks(batches):
        for runs in find_anchored_runs(texts, window, reach):
            source_rows = rows.take(runs.row)
            pieces = with_columns(
                source_rows,
                start=pc.add(source_rows["start"], runs.start - texts.bounds[runs.row]),
                length=runs.length.astype(np.int32),
                bucket=runs.anchor.view(np.int64),
                sightings=runs.sightings,
            )
            if with_text:
                substrings = [
                    texts.raw[start : start + length]
                    for start, length in zip(runs.start, runs.length)
                ]
                pieces = with_columns(pieces, text=pa.array(substrings, pa.binary()))
            yield pieces


def _find_repeats_in_buckets(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pieces in _rebatch_by_bucket(batches):
        encoded = pieces["text"].dictionary_encode()
        texts = Texts.of(encoded.dictionary)
        text_ids = encoded.indices.to_numpy()
        bucket_ids = np.empty(len(texts), np.int64)
        bucket_ids[text_ids] = np.cumsum(run_start_mask(pieces["bucket"].to_numpy()))
        window_counts = np.diff(texts.bounds) - window + 1
        suffixes = concat_ranges(texts.bounds[:-1], window_counts)

        is_repeated = np.zeros(len(texts.data), bool)
        is_repeated[
            find_duplicate_suffixes(
                texts, suffixes, np.repeat(bucket_ids, window_counts), window
            )
        ] = True
        is_repeated[suffixes[np.repeat(np.bincount(text_ids) > 1, window_counts)]] = (
            True
        )

        runs = texts.runs(is_repeated)
        row = lengths_to_segment_ids(runs.counts[text_ids])
        run = concat_ranges(runs.bounds[text_ids], runs.counts[text_ids])
        base_offset = pc.subtract(
            pieces["start"].take(row), texts.bounds[text_ids[row]]
        )
        yield with_columns(
            pieces.select(ROW_KEY).take(row),
            start=pc.add(base_offset, runs.starts[run]),
            end=pc.add(base_offset, runs.ends[run] + window - 1),
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup pieces sorted by bucket into small batches without splitting any bucket."""
    pending = []
    for batch in batches:
        pieces = pa.concat_batches([*pending, batch])
        bucket_starts = np.flatnonzero(run_start_mask(pieces["bucket"].to_numpy()))
        bucket_sizes = np.add.reduceat(
            pc.binary_length(pieces["text"]).to_numpy(), bucket_starts
        )
        for bucket_slice in slice_by_size(bucket_sizes[:-1], SORT_BLOCK_BYTES):
            yield pieces[
                bucket_starts[bucket_slice.start] : bucket_starts[bucket_slice.stop]
            ]
        pending = [pieces[bucket_starts[-1] :]]
    yield from pending
