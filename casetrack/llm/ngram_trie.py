"""One shard of an n-gram model: a trie of Elias-Fano encoded levels in a memory-mapped file.

Each level lists the successors of every node in the level above. The pointers to those lists are
monotonically increasing. So are the successors, once each list is offset by the last value of the
previous one, which makes a word lookup a successor search relative to its context's base (Pibiri
and Venturini, "Efficient data structures for massive n-gram datasets", 2017). Probabilities are
quantized to one byte each.

Smoothing is interpolated absolute discounting: P(w | context) is the discounted probability of w
(`shares`), plus the context's weight (`backoffs`) times P(w | context without its first word).
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs

from casetrack.llm.arrays import (
    lengths_to_offsets,
    dense_ranks,
    factorize,
    run_start_mask,
    run_ids,
)
from casetrack.llm.elias_fano import EliasFano, encode

# Code c represents 10 ** -(c / 64)², so resolution is finest near 1. The last code represents 0.
CERTAIN, IMPOSSIBLE = 0, 255
_CODES_PER_ROOT = 64
PROBABILITIES = np.append(
    10.0 ** -np.square(np.arange(IMPOSSIBLE) / _CODES_PER_ROOT), 0
)


def quantize(probabilities: np.ndarray) -> np.ndarray:
    """Return the nearest one-byte code for each positive probability."""
    codes = np.rint(np.sqrt(-np.log10(probabilities)) * _CODES_PER_ROOT)
    return np.minimum(codes, IMPOSSIBLE - 1).astype(np.uint8)


def build_sections(
    ngrams: np.ndarray,
    discount: float,
    global_totals: Sequence[tuple[np.ndarray, np.ndarray]],
) -> dict[str, bytes]:
    """Build a trie's encoded sections from n-gram records with `first`, `rest` and `count` fields.

    For each context length, `global_totals` holds the indices of the records whose context also
    has n-grams in other shards, and that context's count across all shards.
    """
    roots, nodes = _dictionary_encode(ngrams["first"])
    weights = ngrams["count"].astype(float)
    totals = np.bincount(nodes, weights).astype(np.int64)
    sections = {
        "alphabet 0": encode(roots),
        "counts 0": encode(lengths_to_offsets(totals)),
    }
    for depth, (words, (ngram_idx, global_total)) in enumerate(
        zip(ngrams["rest"].T, global_totals), 1
    ):
        totals[nodes[ngram_idx]] = global_total
        alphabet, symbols = _dictionary_encode(words)
        symbol_bits = len(alphabet).bit_length()
        edges, nodes = dense_ranks(nodes << symbol_bits | symbols)
        parents = edges >> symbol_bits
        labels = (edges & (1 << symbol_bits) - 1) + 1
        successor_counts = np.bincount(parents)
        counts = np.bincount(nodes, weights)
        pointers = lengths_to_offsets(successor_counts)
        bases = lengths_to_offsets(labels[pointers[1:] - 1])
        sections |= {
            f"alphabet {depth}": encode(alphabet),
            f"pointers {depth}": encode(pointers),
            f"words {depth}": encode(np.append(0, bases[parents] + labels)),
            f"shares {depth}": quantize(
                (counts - discount) / totals[parents]
            ).tobytes(),
            f"backoffs {depth}": quantize(
                discount * successor_counts / totals
            ).tobytes(),
        }
        totals = counts
    return sections


def write_sections(sections: Mapping[str, bytes], uri: str) -> None:
    """Write a trie's sections to an uncompressed Arrow file."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    batch = pa.record_batch(
        {name: pa.array([data], pa.binary()) for name, data in sections.items()}
    )
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write(batch)


class Trie:
    """A model shard that serves lookups directly from its encoded sections."""

    def __init__(self, sections: Mapping[str, bytes | pa.Buffer]):
        self._levels: dict[int, dict] = {}
        for name, data in sections.items():
            section_type, depth = name.split()
            is_quantized = section_type in ("shares", "backoffs")
            level = self._levels.setdefault(int(depth), {})
            level[section_type] = (
                np.frombuffer(data, np.uint8) if is_quantized else EliasFano(data)
            )

    @classmethod
    def open(cls, uri: str) -> "Trie":
        """Memory-map a stored trie, or read the shard into memory if it is not a local file."""
        filesystem, path = fs.FileSystem.from_uri(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        data = pa.ipc.open_file(
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        )
        data = data.get_batch(0)
        return cls({name: data[name][0].as_buffer() for name in data.schema.names})

    def look_up(self, ngrams: np.ndarray, responses: np.ndarray) -> None:
        """Traverse the trie for each n-gram, filling `responses` in place as far as it matches.

        `count` is the first word's count. Column d of `backoffs` refers to the first d + 1 words
        as a context, and column d of `shares` to the word that follows them.
        """
        first_words, inverse = factorize(ngrams["first"])
        roots = self._levels[0]["alphabet"].find(first_words)
        cumulative_counts = self._levels[0]["counts"]
        responses["count"] = (
            cumulative_counts[roots + 1] - cumulative_counts[np.maximum(roots, 0)]
        ).take(inverse)
        nodes = roots.take(inverse)
        ngram_idx = np.flatnonzero(nodes >= 0)
        nodes = nodes.take(ngram_idx)
        for column, words in enumerate(ngrams["rest"].T):
            level = self._levels[column + 1]
            responses["backoffs"][:, column][ngram_idx] = level["backoffs"].take(nodes)
            nodes = _find_child_nodes(level, nodes, words[ngram_idx])
            found = np.flatnonzero(nodes >= 0)
            ngram_idx = ngram_idx.take(found)
            nodes = nodes.take(found)
            responses["shares"][:, column][ngram_idx] = level["shares"].take(nodes)


def _dictionary_encode(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct words and each word's index in them. Sorts after deduplicating."""
    distinct, inverse = factorize(words)
    alphabet, symbols = dense_ranks(distinct)
    return alphabet, symbols.take(inverse)


def _find_child_nodes(
    level: Mapping, parents: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Return the child node for each (parent, word) pair, or -1 if there is none.

    Each distinct pair is searched once, in ascending order, so the level is read sequentially.
    """
    distinct_words, word_idx = _dictionary_encode(words)
    word_bits = len(distinct_words).bit_length()
    edges, edge_idx = dense_ranks(parents << word_bits | word_idx)
    symbols = level["alphabet"].find(distinct_words).take(edges & (1 << word_bits) - 1)
    is_run_start = run_start_mask(edges >> word_bits)
    distinct_parents = edges.compress(is_run_start) >> word_bits
    parent_idx = run_ids(is_run_start)
    starts = level["pointers"][distinct_parents]
    ends = level["pointers"][distinct_parents + 1]
    children = (
        level["words"].find(level["words"][starts].take(parent_idx) + symbols + 1) - 1
    )
    return np.where(
        (symbols >= 0) & (children >= 0) & (children < ends.take(parent_idx)),
        children,
        -1,
    ).take(edge_idx)
