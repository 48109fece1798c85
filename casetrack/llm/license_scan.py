"""Detect license text so that documents can be filtered by their terms of use."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    sort_array,
    transform,
    zeroifnull,
)

from casetrack.llm.frames import select_id_and_text
from casetrack.llm.license_texts import LICENSES, Template
from casetrack.llm.templates import Automaton
from casetrack.llm.texts import (
    ALPHANUMERIC,
    Words,
    iter_document_blocks,
    build_list_array,
    with_columns,
)

_MATCH_SCHEMA = (
    "struct<start bigint, end bigint, label string, form string, completeness double>"
)


def find_licenses(
    documents: DataFrame, templates: Sequence[Template] = LICENSES
) -> DataFrame:
    """Return `doc_id`, `n_words`, all `matches`, sorted distinct `labels` and a `score` per row.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A template
    matches when its required words appear exactly. Each match has `start` and `end` word offsets,
    the template's `label` and `form`, and `completeness`: the matched fraction of the template's
    longest variant. The score is the completeness of the longest match (the highest on a tie), or
    0 if there is no match.

    A null or empty text has no words, and long texts are scanned without truncation. Duplicate rows
    and null ids each produce an output row, empty input gives empty output, and other columns are
    ignored. No shuffle is required.
    """
    schema = f"doc_id bigint, n_words bigint, matches array<{_MATCH_SCHEMA}>"
    sort_keys = transform("matches", lambda m: array(m.end - m.start, m.completeness))
    return (
        select_id_and_text(documents)
        .mapInArrow(_LicenseMatcher(templates).scan, schema)
        .withColumn("labels", distinct_labels("matches"))
        .withColumn("score", zeroifnull(array_max(sort_keys)[1]))
    )


def distinct_labels(matches: Column | str) -> Column:
    """Return the sorted distinct labels from an array of matches."""
    return sort_array(array_distinct(transform(matches, lambda match: match.label)))


class _LicenseMatcher:
    """Compiled templates and their vocabulary. Out-of-vocabulary words share the next unused id."""

    def __init__(self, templates: Sequence[Template]):
        self._labels, self._forms, markups = zip(*templates)
        self._automata = [Automaton.compile(markup) for markup in markups]
        vocabulary = {
            state.word
            for automaton in self._automata
            for state in automaton.states
            if state.word
        }
        self._ids = {word: word_id for word_id, word in enumerate(sorted(vocabulary))}

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        max_lengths = np.array([automaton.fullest for automaton in self._automata])
        for rows, texts in iter_document_blocks(batches):
            words = texts.lowered().words(ALPHANUMERIC)
            doc_offsets = words.bounds + np.arange(len(words.bounds))
            start, end, matched_words, template_idx = self._matches(
                words, stops=doc_offsets[1:] - 1
            )
            match_counts = np.diff(np.searchsorted(start, doc_offsets))
            base_offsets = np.repeat(doc_offsets[:-1], match_counts)
            fields = {
                "start": start - base_offsets,
                "end": end - base_offsets,
                "label": pa.array(self._labels).take(template_idx),
                "form": pa.array(self._forms).take(template_idx),
                "completeness": matched_words / max_lengths[template_idx],
            }
            matches = build_list_array(
                match_counts, pa.record_batch(fields).to_struct_array()
            )
            yield with_columns(rows, n_words=words.counts, matches=matches)

    def _matches(self, words: Words, stops: np.ndarray) -> np.ndarray:
        unknown_id = len(self._ids)
        vocabulary = pa.array(list(self._ids), pa.large_binary())
        tokens = (
            pc.index_in(words.strings(), vocabulary).fill_null(unknown_id).to_numpy()
        )
        tokens = np.insert(tokens, words.bounds[1:], unknown_id)
        known_positions = np.flatnonzero(tokens != unknown_id)
        known_ids, matches = tokens[known_positions], []
        for template_idx, automaton in enumerate(self._automata):
            is_start_word = np.isin(
                known_ids, [self._ids[word] for word in automaton.openers]
            )
            spans = automaton.matches(
                tokens, self._ids, known_positions[is_start_word], stops
            )
            matches.append(np.vstack([spans, np.full(spans.shape[1], template_idx)]))
        matches = np.hstack(matches)
        return matches[:, np.argsort(matches[0], kind="stable")]
