"""Version history (SCD Type 2) of revised counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from casetrack.operators.chunks import (
    ChunkedRows,
    chunked_lead,
    chunked_lag,
    chunked_sum_before,
)
from casetrack.revisions.feed import COUNT_KEY, ISSUED_AT, REVISION, is_delete
from casetrack.schema import MONTHLY_CASES


def build_version_history(revisions: DataFrame, chunks: int | None = None) -> DataFrame:
    """Return one row per version of each count, with its version number and validity interval.

    No-op revisions, which repeat the current value or delete an absent count, are ignored. The
    number of revisions per key is unbounded, so they are sorted in chunks.
    """
    case_count = col(MONTHLY_CASES)
    deduplicated_df = revisions.select(
        *COUNT_KEY,
        ISSUED_AT,
        REVISION,
        when(~is_delete(), case_count).alias(MONTHLY_CASES),
    ).distinct()
    changes = (
        ChunkedRows.cut(deduplicated_df, COUNT_KEY, (ISSUED_AT, REVISION), chunks)
        .with_columns(before=chunked_lag(struct(case_count)))
        .where(~case_count.eqNullSafe(col("before")[MONTHLY_CASES]))
        .with_columns(
            valido_ate=chunked_lead(col(ISSUED_AT)),
            earlier_versions=chunked_sum_before(case_count.isNotNull().cast("int")),
        )
    )
    return changes.rows.where(case_count.isNotNull()).select(
        REVISION,
        *COUNT_KEY,
        MONTHLY_CASES,
        (col("earlier_versions") + 1).cast("int").alias("versao"),
        col(ISSUED_AT).alias("valido_de"),
        "valido_ate",
    )
