"""Credential detection and redaction, to keep a model from memorising secrets.

A conditional random field (CRF) tags every token, and its spans are combined with matches from a
few high-confidence regex patterns. The model is serialised with the tasks, and no shuffle is needed.
"""

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, length

from casetrack.llm.frames import select_id_and_text, text_or_empty
from casetrack.llm.secret_patterns import ANY_PATTERN, PATTERNS, find_pattern_matches
from casetrack.llm.secret_tagger import SecretTagger
from casetrack.llm.texts import iter_text_blocks

TAGGED_KIND = "tagged"
SECRET_KINDS = (*PATTERNS, TAGGED_KIND)
PLACEHOLDER = "[REDACTED]"

Span = tuple[str, int, int]
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_secrets(documents: DataFrame, tagger: SecretTagger) -> DataFrame:
    """Return `doc_id` and `secrets` per row, each secret with a `kind`, `start` and exclusive `end`.

    Offsets are in code points, and the span of an assignment includes the variable name. Spans may
    overlap and are sorted by start, with ties in `SECRET_KINDS` order. Null or empty text has no
    spans, and long texts are not truncated. Duplicate rows and null ids each produce an output row,
    empty input gives empty output, and other columns are ignored.
    """

    @arrow_udf("array<struct<kind string, start bigint, end bigint>>")
    def find_secrets_udf(texts: pa.Array) -> pa.Array:
        spans_by_row = _scan_column(tagger, texts)
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS_TYPE
        )

    return select_id_and_text(documents).select(
        "doc_id", find_secrets_udf("text").alias("secrets")
    )


def redact_secrets(
    documents: DataFrame, tagger: SecretTagger, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each contiguous run of secrets with `placeholder` and update `n_chars` if present.

    Rows without secrets (including those with null text) and all other columns are unchanged.
    """

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        redacted_texts = [None] * len(texts)
        for row, spans in _scan_column(tagger, texts).items():
            redacted_texts[row] = _redact_spans(
                _decode_row(texts, row), spans, placeholder
            )
        return pa.array(redacted_texts, pa.string())

    redacted_text = redact_udf(text_or_empty())
    updated_columns = {"text": coalesce(redacted_text, "text")}
    if "n_chars" in documents.columns:
        updated_columns["n_chars"] = coalesce(length(redacted_text), "n_chars")
    return documents.withColumns(updated_columns)


def _scan_column(tagger: SecretTagger, column: pa.Array) -> dict[int, list[Span]]:
    spans_by_row = defaultdict(list)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(column, ANY_PATTERN)
    ).to_pylist():
        for kind, match in find_pattern_matches(_decode_row(column, row)):
            spans_by_row[row].append((kind, *match.span()))
    for rows, texts in iter_text_blocks(column):
        for row, start, end in tagger.spans(texts):
            spans_by_row[rows.start + row].append((TAGGED_KIND, start, end))
    return {
        row: sorted(spans, key=lambda span: span[1])
        for row, spans in spans_by_row.items()
    }


def _decode_row(column: pa.Array, row: int) -> str:
    return column[row].as_buffer().to_pybytes().decode(errors="replace")


def _redact_spans(text: str, spans: Sequence[Span], placeholder: str) -> str:
    clean_parts, cursor = [], 0
    for _, start, end in spans:
        if start > cursor or not clean_parts:
            clean_parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return placeholder.join([*clean_parts, text[cursor:]])
