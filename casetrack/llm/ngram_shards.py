"""Executor-side tasks of the language model: counting, shard building, lookups and scoring.

A token is either a run of characters other than ASCII whitespace, with A-Z lowercased, or the
end-of-text token, which is also the context of the first word. A word is identified by a 63-bit
hash, and as a successor within a shard by 32 of those bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from casetrack.llm.arrays import (
    GOLDEN_RATIO_64,
    HashIndex,
    lengths_to_offsets,
    chain,
    mix64,
    concat_ranges,
    run_start_mask,
    sort_with_order,
)
from casetrack.llm.ngram_trie import (
    CERTAIN,
    IMPOSSIBLE,
    PROBABILITIES,
    Trie,
    build_sections,
    quantize,
    write_sections,
)
from casetrack.llm.parcels import (
    pack,
    pack_by_partition,
    hash_to_partition,
    columns_to_records,
    unpack,
)
from casetrack.llm.texts import (
    NON_SPACE,
    Texts,
    iter_document_blocks,
    build_list_array,
    with_columns,
)

PRIOR_COUNT = 0.5
# A task merges the counts of identical n-grams whenever it has buffered more than this many.
HELD_GRAMS = 1 << 21

_END_TOKEN = 0
_COUNT_BLOCK_BYTES = 1 << 22

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class ModelSummary:
    """A model's settings and its total and distinct training token counts."""

    order: int
    discount: float
    shards: int
    tokens: int
    distinct: int


class ShardLayout:
    """Assigns each n-gram to a shard by its shortest prefix that is not a split context.

    Split contexts are the hot keys, whose n-grams would overload a single shard. They are broadcast
    to every task with their totals, so the caller must limit their number.
    """

    def __init__(self, summary: ModelSummary, split_contexts_df: DataFrame):
        table = split_contexts_df.toArrow().sort_by("context")
        columns = {name: table[name].to_numpy() for name in table.schema.names}
        self.summary = summary
        self._split = split_contexts_df.sparkSession.sparkContext.broadcast(columns)
        suffix_type = ("u4", (summary.order - 1,))
        codes_type = ("u1", (summary.order - 1,))
        self.counted = np.dtype(
            [("first", "i8"), ("rest", *suffix_type), ("count", "i8")]
        )
        self.question = np.dtype(
            [("first", "i8"), ("rest", *suffix_type), ("place", "u4")]
        )
        self.reply = np.dtype(
            [
                ("place", "u4"),
                ("count", "i8"),
                ("backoffs", *codes_type),
                ("shares", *codes_type),
            ]
        )

    def of_split(self, column: str) -> np.ndarray:
        """Return a column of the broadcast table of split contexts."""
        return self._split.value[column]

    def find_split(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return which contexts are split, and their rows in the broadcast table.

        The hash index is cached for the lifetime of the worker's copy of the broadcast.
        """
        split_table = self._split.value
        if "index" not in split_table:
            split_table["index"] = HashIndex(split_table["context"])
        return split_table["index"].find(contexts)

    def split_beginnings(self, ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, for each prefix length, the n-grams whose prefix is a split context.

        Each item holds their indices, the contexts' rows and the prefixes extended by one word.
        """
        ngram_idx = np.arange(len(ngrams))
        prefixes = ngrams["first"].copy()
        for words in ngrams["rest"].T:
            matches, context_idx = self.find_split(prefixes)
            ngram_idx = ngram_idx[matches]
            # Invert the bits: the end token is 0, so two of them would otherwise hash to 0 again.
            prefixes = chain(~prefixes[matches].view(np.uint64), words[ngram_idx]).view(
                np.int64
            )
            yield ngram_idx, context_idx, prefixes

    def deal(self, ngrams: np.ndarray) -> pa.RecordBatch:
        """Partition the n-grams into one payload per destination shard."""
        shard_keys = ngrams["first"].copy()
        for ngram_idx, _, prefixes in self.split_beginnings(ngrams):
            shard_keys[ngram_idx] = prefixes
        return pack_by_partition(
            ngrams,
            hash_to_partition(mix64(shard_keys.view(np.uint64)), self.summary.shards),
        )


def count_words(batches: Batches) -> Batches:
    """Yield each token, as `context`, with its partial `count` per chunk of a few million."""
    buffered = []
    for _, texts in iter_document_blocks(batches):
        buffered.append(_tokenize(texts)[0])
        if sum(map(len, buffered)) > 2 * HELD_GRAMS:
            yield _count_words(buffered)
            buffered = []
    if buffered:
        yield _count_words(buffered)


def count_contexts(layout: ShardLayout, length: int, batches: Batches) -> Batches:
    """Count each block's candidate hot contexts of a given length: a split `parent` plus a word."""
    for _, texts in iter_document_blocks(batches):
        tokens, _ = _tokenize(texts)
        candidate_idx, _ = layout.find_split(np.roll(tokens, 1 - length))
        ngrams = _extract_ngrams(tokens, layout.question, 0).take(candidate_idx)
        # Drop contexts that extend past the end of a text, since they are only padding.
        ngrams = ngrams.compress(ngrams["rest"][:, : length - 2].all(axis=1))
        _, parent, prefixes = list(layout.split_beginnings(ngrams))[length - 2]
        context, first_idx, count = np.unique(
            prefixes, return_index=True, return_counts=True
        )
        parent = layout.of_split("context")[parent[first_idx]]
        yield pa.record_batch({"context": context, "count": count, "parent": parent})


def send_counts(layout: ShardLayout, batches: Batches) -> Batches:
    """Yield each block's distinct n-grams with their counts, partitioned by shard."""
    for _, texts in iter_document_blocks(batches, _COUNT_BLOCK_BYTES):
        yield layout.deal(
            _combine_ngram_counts(
                _extract_ngrams(_tokenize(texts)[0], layout.counted, 1)
            )
        )


def build_shard(
    layout: ShardLayout, folder: str, part: int, payloads: Batches
) -> pa.RecordBatch:
    """Write a shard's trie and count, per split `context`, the successors unique to this shard.

    Each task attempt writes its own file. The model lists only that of the successful attempt.
    """
    ngrams, buffer_limit = [], HELD_GRAMS
    for batch in payloads:
        ngrams.append(unpack(batch["records"], layout.counted)[0])
        if sum(map(len, ngrams)) > buffer_limit:
            ngrams = [_combine_ngram_counts(np.concatenate(ngrams))]
            buffer_limit = max(buffer_limit, 2 * len(ngrams[0]))
    ngrams = np.concatenate(ngrams)
    contexts = layout.of_split("context")
    totals = []
    parent_idx = []
    for ngram_idx, context, prefixes in layout.split_beginnings(ngrams):
        totals.append((ngram_idx, layout.of_split("count")[context]))
        prefixes, first_idx = np.unique(prefixes, return_index=True)
        parent_idx.append(context[np.delete(first_idx, layout.find_split(prefixes)[0])])
    filename = f"{part:08}-{uuid4().hex}.arrow"
    write_sections(
        build_sections(ngrams, layout.summary.discount, totals), f"{folder}/{filename}"
    )
    context, successor_counts = np.unique_counts(contexts[np.concatenate(parent_idx)])
    row = {"file": [filename], "context": [context], "successors": [successor_counts]}
    return pa.record_batch({"part": pa.array([part], pa.int32()), **row})


def ask(layout: ShardLayout, batches: Batches) -> Batches:
    """Yield each block's n-gram lookup requests, partitioned by shard.

    One payload per block also carries the document ids and lengths through the round trip.
    """
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, (rows, texts) in enumerate(
        iter_document_blocks(batches), first_block_id
    ):
        tokens, lengths = _tokenize(texts)
        payloads = layout.deal(
            _extract_ngrams(tokens, layout.question, np.arange(len(tokens)))
        )
        docs_per_payload = len(rows) * (
            np.arange(len(payloads)) == len(tokens) % len(payloads)
        )
        yield with_columns(
            payloads,
            block=np.full(len(payloads), block_id),
            doc_ids=build_list_array(docs_per_payload, rows["doc_id"]),
            lengths=build_list_array(docs_per_payload, lengths),
        )


def answer(layout: ShardLayout, folder: str, batches: Batches) -> Batches:
    """Replace each payload's lookup requests with responses. Payloads arrive grouped by shard."""
    current_filename, trie = None, None
    for batch in batches:
        requests, offsets = unpack(batch["records"], layout.question)
        responses = columns_to_records(
            layout.reply, requests["place"], 0, CERTAIN, IMPOSSIBLE
        )
        shard_starts = np.flatnonzero(run_start_mask(batch["part"].to_numpy()))
        shard_offsets = offsets[np.append(shard_starts, len(batch))]
        for filename, start, end in zip(
            batch["file"].take(shard_starts).to_pylist(),
            shard_offsets,
            shard_offsets[1:],
        ):
            if filename:
                current_filename, trie = filename, (
                    trie
                    if filename == current_filename
                    else Trie.open(f"{folder}/{filename}")
                )
                trie.look_up(requests[start:end], responses[start:end])
        _fill_split_context_totals(layout, requests, responses)
        yield with_columns(batch.drop_columns("file"), records=pack(responses, offsets))


def aggregate_scores(layout: ShardLayout, payloads: pa.Table) -> pa.Table:
    """Aggregate all of one block's lookup responses into per-document counts and scores."""
    summary, (responses, _) = layout.summary, unpack(payloads["records"], layout.reply)
    lengths = pc.list_flatten(payloads["lengths"]).to_numpy()
    offsets = lengths_to_offsets(lengths)
    position = concat_ranges(0, lengths)
    token_order = np.empty(len(position), np.int64)
    token_order[responses["place"]] = np.arange(len(position))
    responses = responses.take(token_order)

    # Each n-gram predicts the next token; a text's last one predicts its leading end token.
    counts = np.roll(responses["count"], -1)
    counts[offsets[1:] - 1] = responses["count"][offsets[:-1]]
    prob = unigram_prob = (counts + PRIOR_COUNT) / (
        summary.tokens + PRIOR_COUNT * (summary.distinct + 1)
    )
    for lag in range(summary.order - 1):
        discounted_prob = PROBABILITIES[np.roll(responses["shares"][:, lag], lag)]
        backoff = PROBABILITIES[np.roll(responses["backoffs"][:, lag], lag)]
        prob = np.where(
            position >= lag, np.minimum(discounted_prob + backoff * prob, 1), prob
        )
    per_token = {
        "n_known": counts > 0,
        "base_score": np.log10(unigram_prob),
        "score": np.log10(prob),
    }
    sums = {
        name: np.add.reduceat(values, offsets[:-1])
        for name, values in per_token.items()
    }
    return pa.table(
        {"doc_id": pc.list_flatten(payloads["doc_ids"]), "n_tokens": lengths, **sums}
    )


def _fill_split_context_totals(
    layout: ShardLayout, requests: np.ndarray, responses: np.ndarray
) -> None:
    """Fill in split-context statistics from the layout, since no single shard has the totals."""
    discount = layout.summary.discount
    parent_counts = np.zeros(len(requests))
    for depth, (ngram_idx, context_idx, _) in enumerate(
        layout.split_beginnings(requests)
    ):
        count, successor_counts = (
            layout.of_split(name)[context_idx] for name in ("count", "successors")
        )
        responses["backoffs"][ngram_idx, depth] = quantize(
            discount * successor_counts / count
        )
        if depth:
            responses["shares"][ngram_idx, depth - 1] = quantize(
                (count - discount) / parent_counts[ngram_idx]
            )
        else:
            responses["count"][ngram_idx] = count
        parent_counts[ngram_idx] = count


def _count_words(tokens: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.unique_counts(np.concatenate(tokens))), ["context", "count"]
    )


def _tokenize(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's end token followed by its word hashes, and the token count per text."""
    words = texts.lowered().words(NON_SPACE)
    hashes = (words.hashes() >> np.uint64(1)).view(np.int64)
    return np.insert(hashes, words.bounds[:-1], _END_TOKEN), words.counts + 1


def _extract_ngrams(
    tokens: np.ndarray, kind: np.dtype, last_field: np.ndarray | int
) -> np.ndarray:
    """Return the n-gram starting at each token, padded with end tokens past the end of its text."""
    (suffix_length,) = kind["rest"].shape
    padded = np.append(tokens, np.full(suffix_length, _END_TOKEN))
    suffixes = np.empty((len(tokens), suffix_length), np.uint32)
    within_text = True
    for i in range(suffix_length):
        next_tokens = padded[i + 1 : i + 1 + len(tokens)]
        within_text = within_text & (next_tokens != _END_TOKEN)
        suffixes[:, i] = next_tokens * within_text
    return columns_to_records(kind, tokens, suffixes, last_field)


def _combine_ngram_counts(ngrams: np.ndarray) -> np.ndarray:
    """Sum the counts of identical n-grams, keeping those with the same first word adjacent.

    Records are sorted by a truncated hash. A collision can leave an n-gram with several partial
    counts, which are summed when its trie is built.
    """
    bits = (63 - len(ngrams).bit_length()) // 2
    first_words = ngrams["first"].copy()
    hashes = first_words.view(np.uint64)
    for words in ngrams["rest"].T:
        hashes = (hashes + words) * GOLDEN_RATIO_64
    sort_keys = (first_words & (1 << bits) - 1) << bits | (
        hashes >> np.uint64(64 - bits)
    ).view(np.int64)
    ngrams = ngrams.take(sort_with_order(sort_keys)[1])
    run_starts = np.flatnonzero(run_start_mask(ngrams["first"], *ngrams["rest"].T))
    combined = ngrams.take(run_starts)
    combined["count"] = np.diff(
        lengths_to_offsets(ngrams["count"])[np.append(run_starts, len(ngrams))]
    )
    return combined
