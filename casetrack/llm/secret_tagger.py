"""BIO (begin, inside, outside) tagging of secrets using token shape and context features."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from casetrack.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets
from casetrack.llm.crf import BEGIN, FEATURE_BITS, INSIDE, OUTSIDE, LinearChainCRF
from casetrack.llm.texts import Texts, Words

# A token is a run of these characters. Its shape is a bitmask of the classes it contains.
_CHAR_CLASSES = (
    ascii_lowercase.encode() + bytes(range(128, 256)),
    ascii_uppercase.encode(),
    digits.encode(),
    b"_-",
    b"+/",
    bytes(range(128, 256)),
    (ascii_lowercase[6:] + ascii_uppercase[6:]).encode(),
)
_SHAPE_TABLE = bytes(
    sum((b in chars) << bit for bit, chars in enumerate(_CHAR_CLASSES))
    for b in range(256)
)
_CASE_OR_DIGIT_MASK = 0b111
# Token length buckets, with a dedicated bucket for each common key length.
_LENGTH_BUCKETS = np.digitize(
    range(66), [3, 5, 8, 12, 16, 20, 24, 32, 33, 36, 37, 40, 41, 64, 65]
)
_ASSIGNMENT_CHAR_TABLE = bytes(byte in b"=:" for byte in range(256))


class TrainingExample(NamedTuple):
    """A short text and the spans of its secrets, as code point offsets."""

    text: str
    secrets: Sequence[tuple[int, int]]


@dataclass(frozen=True)
class SecretTagger:
    """A fitted CRF secret tagger with a fixed model size of 3 MB."""

    model: LinearChainCRF

    @classmethod
    def fit(cls, examples: Sequence[TrainingExample]) -> "SecretTagger":
        """Train on labelled examples. Any token that overlaps a secret is tagged as part of it."""
        texts = Texts.of(pa.array([example.text for example in examples], pa.string()))
        byte_classes = texts.classes(_SHAPE_TABLE)
        tokens = texts.runs(byte_classes > 0)
        tags = np.full(len(tokens), OUTSIDE)
        for (text, secrets), base_offset in zip(examples, texts.bounds):
            for span in secrets:
                start, end = (
                    base_offset + len(text[:offset].encode()) for offset in span
                )
                first_token = np.searchsorted(tokens.ends, start, "right")
                span_tags = tags[first_token : np.searchsorted(tokens.starts, end)]
                span_tags[:], span_tags[:1] = INSIDE, BEGIN
        return cls(
            LinearChainCRF.fit(
                _hash_features(tokens, byte_classes), tags, tokens.counts
            )
        )

    def spans(self, texts: Texts) -> Iterator[tuple[int, int, int]]:
        """Return (text index, start, end) for each predicted secret, with offsets in code points."""
        byte_classes = texts.classes(_SHAPE_TABLE)
        tokens = texts.runs(byte_classes > 0)
        tags = self.model.decode(
            self.model.emissions(_hash_features(tokens, byte_classes)), tokens.counts
        )
        is_continuation = np.append(
            (tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE), False
        )
        is_continuation[tokens.bounds] = False
        starts = tokens.starts[(tags != OUTSIDE) & ~is_continuation[:-1]]
        ends = tokens.ends[(tags != OUTSIDE) & ~is_continuation[1:]]
        row = np.searchsorted(texts.bounds, starts, "right") - 1
        offsets = np.array([texts.bounds[row], starts, ends])
        offsets -= np.searchsorted(np.flatnonzero(texts.data & 0xC0 == 0x80), offsets)
        return zip(row.tolist(), *(offsets[1:] - offsets[0]).tolist())


def _hash_features(tokens: Words, byte_classes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield one array per feature template, holding the hashed feature index of every token."""
    for template_id, values in enumerate(
        _apply_feature_templates(tokens, byte_classes)
    ):
        hashed = (
            values.view(np.uint64) + np.uint64((template_id + 1) * 0x1234567890ABCD)
        ) * GOLDEN_RATIO_64
        yield (hashed >> np.uint64(64 - FEATURE_BITS)).view(np.int64)


def _apply_feature_templates(
    tokens: Words, byte_classes: np.ndarray
) -> Iterator[np.ndarray]:
    texts = tokens.texts
    starts = tokens.starts
    ends = tokens.ends
    counts = tokens.counts
    nonempty_rows = np.flatnonzero(counts)

    def lag(values: np.ndarray, default=0) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[tokens.bounds[nonempty_rows]] = default
        return shifted

    def lead(values: np.ndarray, default=0) -> np.ndarray:
        shifted = np.roll(values, -1)
        shifted[tokens.bounds[nonempty_rows + 1] - 1] = default
        return shifted

    # Token features: character classes, length, case and digit transitions, and prefix.
    lengths = ends - starts
    classes = np.bitwise_or.reduceat(byte_classes, starts).astype(np.int64)
    shape = classes << 4 | _LENGTH_BUCKETS[np.minimum(lengths, 65)]
    cumulative_transitions = lengths_to_offsets(
        (byte_classes[1:] ^ byte_classes[:-1]) & _CASE_OR_DIGIT_MASK > 0
    )
    transitions = np.minimum(
        cumulative_transitions[ends - 1] - cumulative_transitions[starts], 12
    )
    yield from (classes, shape, classes << 4 | transitions)
    yield texts.head(starts, np.where(transitions > 1, np.minimum(lengths, 4), 0))

    # Context features: separators on both sides, and the suffixes of words such as `db_password`.
    gap = np.minimum(starts - lag(ends, texts.bounds[nonempty_rows]), 4)
    left_sep = texts.head(starts - gap, gap).view(np.int64)
    right_sep = texts.head(
        ends, np.minimum(lead(starts, texts.bounds[nonempty_rows + 1]) - ends, 2)
    )
    suffix_length = np.minimum(lengths, 5)
    suffix = texts.lowered().head(ends - suffix_length, suffix_length).view(np.int64)
    yield from (
        left_sep,
        right_sep,
        suffix,
        lag(suffix),
        lag(lag(suffix)),
        lead(suffix),
    )
    yield from (
        lag(shape) << 32 | left_sep,
        lead(shape) << 16 | right_sep.view(np.int64),
    )

    # Document features: density of `=` and `:` (suggests config or code), and a private key marker.
    assignments = np.flatnonzero(texts.classes(_ASSIGNMENT_CHAR_TABLE).view(bool))
    assignments = np.diff(np.searchsorted(assignments, texts.bounds))
    text_spans = zip(texts.bounds.tolist(), texts.bounds[1:].tolist())
    has_private_key = np.array(
        [texts.raw.find(b"PRIVATE KEY-", *span) >= 0 for span in text_spans], np.int64
    )
    doc_type = (
        np.digitize(assignments / np.maximum(counts, 1), [0.1, 0.3]) << 1
        | has_private_key
    )
    yield np.repeat(doc_type, counts) << 16 | shape
