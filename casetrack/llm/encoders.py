"""Tokenize text with a public vocabulary file, matching its library's ids for the whole text.

Texts are split into short segments at guaranteed token boundaries. The segments are passed to the
tokenizer library in batches of similar byte size and cached, so a repeated segment is encoded only
once. If the vocabulary's settings guarantee no such boundaries, texts are encoded unsplit.
"""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from casetrack.llm.arrays import slice_by_size, lengths_to_offsets
from casetrack.llm.texts import NON_SPACE, Texts, Words

BATCH_BYTES = 1 << 22
LIBRARY_BATCH_BYTES = 1 << 16
REMEMBERED_BYTES = 150_000_000
_ENTRY_BYTES = 130

# The split pattern and normalisers of vocabularies that drop whitespace and use end-of-word markers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_BYTE_SPLITTER = _WORD_SPLITTERS[1] | {"use_regex": True}


class Vocabulary:
    """A tokenizers `.json` file or a sentencepiece `.model` file, broadcast to all executors."""

    def __init__(self, spark: SparkSession, path: str | Path):
        path = Path(path)
        self._load = {
            ".json": _build_tokenizers_encoder,
            ".model": _build_sentencepiece_encoder,
        }[path.suffix]
        self._shared = spark.sparkContext.broadcast({"file": path.read_bytes()})

    def encoder(self) -> "Encoder":
        """Return the encoder within a task, cached in the Python worker's copy of the broadcast."""
        worker_cache = self._shared.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = self._load(worker_cache["file"])
        return worker_cache["encoder"]


class Encoder:
    """Encodes blocks of texts, with a size-bounded cache of token ids per segment."""

    def __init__(
        self, encode: Callable[[list[str]], list], split: Callable[[Texts], Words]
    ):
        self._encode, self._split = encode, split
        self._known: dict[bytes, bytes] = {}
        self._held = 0

    def lengths(self, texts: Texts) -> np.ndarray:
        """Return the token count of each text."""
        segments = self._split(texts)
        token_counts = [
            _count_packed_tokens(ids)[indices]
            for ids, indices in self._batches(segments)
        ]
        return _totals(token_counts, segments)

    def ids(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and the concatenated token ids."""
        segments = self._split(texts)
        chunks = [ids.take(indices) for ids, indices in self._batches(segments)]
        ids = np.frombuffer(
            b"".join(Texts.of(chunk).data for chunk in chunks), np.uint32
        )
        return _totals([_count_packed_tokens(chunk) for chunk in chunks], segments), ids

    def _batches(self, segments: Words) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield, per batch, the packed ids of its unique segments and the inverse indices."""
        strings = segments.strings()
        for batch in slice_by_size(segments.ends - segments.starts, BATCH_BYTES):
            dict_encoded = strings[batch].dictionary_encode()
            unique_segments = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
            ids = list(map(self._known.get, unique_segments))
            cache_misses = np.array(
                [idx for idx, packed in enumerate(ids) if packed is None], np.int64
            )
            sizes = pc.binary_length(dict_encoded.dictionary).to_numpy()[cache_misses]
            for sub_batch in slice_by_size(sizes, LIBRARY_BATCH_BYTES):
                for idx, packed in zip(
                    cache_misses[sub_batch].tolist(),
                    self._learn(unique_segments[cache_misses[sub_batch]]),
                ):
                    ids[idx] = packed
            yield pa.array(ids, pa.large_binary()), dict_encoded.indices.to_numpy()

    def _learn(self, segments: np.ndarray) -> list[bytes]:
        encoded = self._encode(
            [segment.decode(errors="replace") for segment in segments]
        )
        packed = [array("I", ids).tobytes() for ids in encoded]
        while self._held > REMEMBERED_BYTES:
            # Evict the newer half of the cache, since segments seen first tend to be frequent.
            self._known = dict(islice(self._known.items(), len(self._known) // 2))
            self._held = _estimate_cache_bytes(self._known, self._known.values())
        self._known.update(zip(segments, packed))
        self._held += _estimate_cache_bytes(segments, packed)
        return packed


def _estimate_cache_bytes(segments, packed) -> int:
    return _ENTRY_BYTES * len(packed) + sum(map(len, segments)) + sum(map(len, packed))


def _count_packed_tokens(packed: pa.Array) -> np.ndarray:
    return pc.binary_length(packed).to_numpy() // 4


def _totals(token_counts: list[np.ndarray], segments: Words) -> np.ndarray:
    return np.diff(
        lengths_to_offsets(np.concatenate([np.zeros(0, np.int64), *token_counts]))[
            segments.bounds
        ]
    )


def _build_sentencepiece_encoder(file: bytes) -> Encoder:
    model = SentencePieceProcessor(model_proto=file)
    fullwidth_char = "\N{FULLWIDTH LATIN SMALL LETTER B}"
    preserves_text = (
        model.normalize(f" A  {fullwidth_char}\n") == f"▁▁A▁▁{fullwidth_char}\n"
    )
    pieces = map(model.id_to_piece, range(model.vocab_size()))
    prefix_ids = model.encode("\n")
    merges_across_whitespace = any(
        "▁" in piece.lstrip("▁") or "\n" in piece for piece in pieces
    )
    if not preserves_text or merges_across_whitespace or model.unk_id() in prefix_ids:
        return Encoder(lambda texts: model.encode(texts, num_threads=1), _keep_unsplit)

    def encode(segments: list[str]) -> list:
        """Encode each segment after a newline, which never merges, to avoid a dummy prefix space."""
        encoded = model.encode([f"\n{segment}" for segment in segments], num_threads=1)
        return [ids[len(prefix_ids) :] for ids in encoded]

    return Encoder(encode, _split_before_spaces_and_newlines)


def _build_tokenizers_encoder(file: bytes) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return Encoder(encode, _select_splitter(json.loads(file)))


def _select_splitter(settings: dict) -> Callable[[Texts], Words]:
    normalizer = settings["normalizer"] or {}
    pre_tokenizer = settings["pre_tokenizer"] or {}
    for token in settings["added_tokens"]:
        is_context_sensitive = any(
            token[flag] for flag in ("lstrip", "rstrip", "single_word", "normalized")
        )
        if is_context_sensitive or not re.fullmatch(r"<[^\s.,]+>", token["content"]):
            return _keep_unsplit
    if not normalizer and pre_tokenizer == _BYTE_SPLITTER:
        return _split_before_spaces
    steps = normalizer.get("normalizers"), pre_tokenizer.get("pretokenizers")
    return (
        _split_normalized_words
        if steps == (_WORD_NORMALIZERS, _WORD_SPLITTERS)
        else _keep_unsplit
    )


def _keep_unsplit(texts: Texts) -> Words:
    return texts.runs(np.ones(len(texts.data), bool))


def _split_before_spaces(texts: Texts) -> Words:
    """Split into segments that keep their leading space, as byte-level tokens do."""
    return texts.runs(np.ones(len(texts.data), bool), _find_leading_spaces(texts))


def _split_before_spaces_and_newlines(texts: Texts) -> Words:
    """Prepend sentencepiece's dummy prefix space, then split before spaces and newlines."""
    non_empty = np.diff(texts.bounds) > 0
    prefixed = np.insert(
        np.frombuffer(texts.raw, np.uint8), texts.bounds[:-1][non_empty], ord(" ")
    )
    texts = Texts(prefixed.tobytes(), texts.bounds + lengths_to_offsets(non_empty))
    split_points = np.append(
        _find_leading_spaces(texts), np.flatnonzero(texts.data == ord("\n"))
    )
    return texts.runs(np.ones(len(texts.data), bool), split_points)


def _find_leading_spaces(texts: Texts) -> np.ndarray:
    """Find the spaces guaranteed not to follow whitespace or sentencepiece's whitespace marker.

    In UTF-8, all such non-ASCII characters start with the byte C2, E1, E2 or E3.
    """
    padded = np.frombuffer(texts.raw, np.uint8)
    spaces = np.flatnonzero(texts.data == ord(" "))
    may_follow_whitespace = (padded[spaces - 1] <= ord(" ")) | (
        padded[spaces - 2] == 0xC2
    )
    return spaces[
        ~(may_follow_whitespace | np.isin(padded[spaces - 3], (0xE1, 0xE2, 0xE3)))
    ]


def _split_normalized_words(texts: Texts) -> Words:
    """Split into words, detaching periods and commas and lowercasing initials for more cache hits."""
    padded = np.frombuffer(texts.raw, np.uint8).copy()
    lowered = np.frombuffer(texts.lowered().raw, np.uint8)
    punctuation = np.flatnonzero((padded == ord(".")) | (padded == ord(",")))
    follows_letter = (lowered[punctuation - 1] >= ord("a")) & (
        lowered[punctuation - 1] <= ord("z")
    )
    words = texts.runs(texts.classes(NON_SPACE).view(bool), punctuation[follows_letter])
    # Only lowercase before ASCII: composition with a combining mark can depend on letter case.
    safe_starts = words.starts[padded[words.starts + 1] < 128]
    padded[safe_starts] = lowered[safe_starts]
    return Words(
        Texts(padded.tobytes(), texts.bounds), words.starts, words.ends, words.bounds
    )
