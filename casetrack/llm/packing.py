"""Bin-pack documents into fixed-capacity training sequences, splitting only oversized documents.

A sequence holds at most two pieces longer than a third of the capacity, so these are paired first
by greedy matching. The smaller pieces are then placed with best-fit decreasing. Pieces of equal
length are interchangeable, so both steps run on the length histogram, whose size is bounded by the
capacity. Each piece is then assigned a position by its rank among pieces of the same length.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from casetrack.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from casetrack.llm.encoders import BATCH_BYTES, Vocabulary
from casetrack.llm.frames import checkpoint, select_id_and_text
from casetrack.llm.parcels import pack
from casetrack.llm.texts import iter_document_blocks, with_columns
from casetrack.session import create_literal_df, get_shuffle_partitions

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Approximate maximum number of tokens per ranking task, equal to 128 MB of token ids.
LANE_TOKENS = 1 << 25


class Placement(NamedTuple):
    """Equal-length pieces with consecutive ranks, placed `each` per sequence from `offset` on."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    each: int
    offset: int


def tokenize_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id` and split the ids into pieces of `capacity` tokens.

    The last piece may be shorter. Each has a `doc_id`, a `piece` index, a `start` token offset, a
    `length`, and its `ids` as little-endian 32-bit integers. A null or empty text yields only the
    end id. Duplicate rows and null ids get their own pieces, and other columns are ignored.
    """
    split_batches = partial(_tokenize_and_split_batches, vocabulary, capacity, end_id)
    return select_id_and_text(documents).mapInArrow(split_batches, PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, leaving no gaps between pieces.

    Pieces of equal length are ranked by a hash of `doc_id` and `piece`, so the packing does not
    depend on how the input is partitioned. Empty input yields no rows. Existing `sequence_id` and
    `offset` columns are overwritten, and all other columns are preserved.
    """
    spark = pieces.sparkSession
    row_id = monotonically_increasing_id()
    checkpointed_df = checkpoint(
        pieces.select(
            "length",
            xxhash64(coalesce("doc_id", row_id), "piece").alias("lot"),
            row_id.alias("arrival"),
            struct("*").alias("row"),
        )
    )
    histogram = dict(checkpointed_df.groupBy("length").count().collect())
    schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan_df = create_literal_df(spark, plan_packing(histogram, capacity), schema)
    total_tokens = sum(length * count for length, count in histogram.items())
    num_partitions = max(
        get_shuffle_partitions(spark), math.ceil(total_tokens / LANE_TOKENS)
    )
    relative_rank = col("rank") - col("first_rank")
    placed_row = (
        col("row")
        .withField("sequence_id", expr("first_sequence + (rank - first_rank) DIV each"))
        .withField(
            "offset", col("offset") + relative_rank % col("each") * col("length")
        )
    )
    return (
        _rank_within_length(checkpointed_df, num_partitions)
        .join(broadcast(plan_df), "length")
        .where(relative_rank.between(0, col("pieces") - 1))
        .select(placed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `lengths`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute the placements from a histogram of piece lengths."""
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    plan = _PackingPlan(histogram, capacity)
    plan.match([length for length in sorted(histogram) if 3 * length > capacity])
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length)
    return plan.placements


class _PackingPlan:
    """Packing state. Identically filled sequences form a run: (free space, first id, count)."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._left = Counter(histogram)
        self._capacity = capacity
        self._runs: list[tuple[int, int, int]] = []
        self._sequences = 0

    def match(self, lengths: list[int]) -> None:
        """Repeatedly pair the longest remaining piece with the longest one that fits beside it."""
        while lengths:
            longest = lengths[-1]
            num_candidates = len(lengths) - (self._left[longest] == 1)
            idx = bisect_right(lengths, self._capacity - longest, hi=num_candidates) - 1
            pair = [longest, lengths[idx]] if idx >= 0 else [longest]
            count = min(self._left[length] // pair.count(length) for length in pair)
            run = self._open(count)
            for length in pair:
                run = self._put(length, run, each=1)
                if not self._left[length]:
                    del lengths[bisect_left(lengths, length)]
            insort(self._runs, run)

    def best_fit(self, length: int) -> None:
        """Place pieces of one length in the tightest-fitting sequences, then in new ones."""
        while remaining := self._left[length]:
            idx = bisect_left(self._runs, (length,))
            if idx < len(self._runs):
                free_space, first_sequence, count = self._runs.pop(idx)
            else:
                free_space, first_sequence, count = self._open(
                    max(1, remaining // (self._capacity // length))
                )
            per_sequence = min(remaining, free_space // length)
            num_used = min(count, remaining // per_sequence)
            insort(
                self._runs,
                self._put(length, (free_space, first_sequence, num_used), per_sequence),
            )
            if num_used < count:
                insort(
                    self._runs,
                    (free_space, first_sequence + num_used, count - num_used),
                )

    def _open(self, count: int) -> tuple[int, int, int]:
        self._sequences += count
        return self._capacity, self._sequences - count, count

    def _put(
        self, length: int, run: tuple[int, int, int], each: int
    ) -> tuple[int, int, int]:
        free_space, first_sequence, count = run
        rank = self._histogram[length] - self._left[length]
        offset = self._capacity - free_space
        self.placements.append(
            Placement(length, rank, count * each, first_sequence, each, offset)
        )
        self._left[length] -= count * each
        return free_space - each * length, first_sequence, count


def _rank_within_length(pieces: DataFrame, num_partitions: int) -> DataFrame:
    """Add each piece's `rank` within its length, salting the window as a length may be a hot key.

    The salt column, `lane`, spreads every length evenly across partitions. In each partition, an
    offset row sorts ahead of each length's pieces and holds their count in earlier partitions, so
    the pieces are shuffled and sorted only once.
    """
    pieces = pieces.withColumn("lane", pmod("lot", lit(num_partitions)).cast("int"))
    offset_window = Window.partitionBy("length").orderBy("lane")
    counts_df = pieces.groupBy("length", "lane").count()
    offsets_df = counts_df.withColumn(
        "count", F.sum("count").over(offset_window) - col("count")
    )
    rank_window = Window.partitionBy("lane", "length").orderBy(
        asc_nulls_first("lot"), "arrival"
    )
    return (
        pieces.withColumn("count", lit(1))
        .unionByName(offsets_df, allowMissingColumns=True)
        .repartitionById(num_partitions, "lane")
        .withColumn(
            "rank",
            F.sum("count").over(rank_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .where(col("lot").isNotNull())
    )


def _tokenize_and_split_batches(
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = vocabulary.encoder()
    for rows, texts in iter_document_blocks(batches, BATCH_BYTES):
        token_counts, ids = encoder.ids(texts)
        ids = np.insert(ids, np.cumsum(token_counts), end_id).astype("<u4", copy=False)
        piece_counts = token_counts // capacity + 1
        row_idx = lengths_to_segment_ids(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        lengths = np.minimum(token_counts[row_idx] + 1 - piece_idx * capacity, capacity)
        yield with_columns(
            rows.take(row_idx),
            piece=piece_idx.astype(np.int32),
            start=piece_idx * capacity,
            length=lengths,
            ids=pack(ids, lengths_to_offsets(lengths)),
        )
