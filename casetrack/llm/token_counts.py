"""Per-document token counts for token budgets, length filters and mixing weights."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from casetrack.llm.encoders import BATCH_BYTES, Vocabulary
from casetrack.llm.frames import select_id_and_text
from casetrack.llm.texts import iter_text_blocks


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the number of tokens in `text`, excluding BOS and EOS. Null or empty text gives 0.

    The Arrow UDF returns only lengths, so token IDs never leave the Python worker.
    """

    @arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = vocabulary.encoder()
        for batch in batches:
            lengths = np.zeros(len(batch), np.int64)
            for row_slice, texts in iter_text_blocks(batch, BATCH_BYTES):
                lengths[row_slice] = encoder.lengths(texts)
            yield pa.array(lengths)

    return count_tokens(text)


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each input row, without a shuffle.

    Null text is treated as empty, and long texts are never truncated. Duplicate rows and null IDs
    are preserved, empty input produces empty output, and other columns are ignored.
    """
    return select_id_and_text(documents).select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        token_count("text", vocabulary).alias("n_tokens"),
    )
