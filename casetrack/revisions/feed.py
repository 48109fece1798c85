"""The revision feed, a change feed in which each record upserts or deletes one monthly count.

Revisions can arrive late, duplicated and out of order. Revisions of the same key are ordered by
issue time and then by id, so results do not depend on arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from casetrack.operators.cases import filter_valid_dates
from casetrack.operators.cleaning import clean_facts
from casetrack.operators.totals import filter_residents
from casetrack.schema import (
    CODE,
    DEFAULT_PERIOD,
    DISEASE,
    MONTH,
    MONTHLY_CASES,
    YEAR,
    Grain,
    Period,
)

REVISION = "id_revisao"
OPERATION = "operacao"
ISSUED_AT = "emitido_em"
RECEIVED_AT = "recebido_em"
DELETE_OPERATION = "D"

COUNT_KEY = (DISEASE, *Grain.MONTHLY.keys)
# Identifies a count within a single role.
CELL_KEY = (DISEASE, CODE, YEAR, MONTH)


def clean_revisions(feed: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Apply the bronze cleaning rules to the feed so that its keys match the stored counts."""
    return clean_facts(
        feed, period, unchanged=(REVISION, OPERATION, ISSUED_AT, RECEIVED_AT)
    )


def filter_dated_revisions(
    feed: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Keep revisions of resident counts that have a valid month within the period."""
    return filter_valid_dates(filter_residents(feed), Grain.MONTHLY, period)


def is_delete() -> Column:
    """Return a predicate that is true for deletes. A null operation is not a delete."""
    return col(OPERATION).eqNullSafe(DELETE_OPERATION)


def issue_order_struct() -> Column:
    """Return the revision payload as a struct that sorts by issue time and then revision id."""
    return struct(ISSUED_AT, REVISION, OPERATION, MONTHLY_CASES)


def last_revisions(revisions: DataFrame, keys: Sequence[str] = COUNT_KEY) -> DataFrame:
    """Return the latest revision for each key, including deletes.

    Uses an aggregation instead of a window so that each task reduces a hot key to one row before
    the shuffle.
    """
    latest_df = revisions.groupBy(*keys).agg(F.max(issue_order_struct()).alias("last"))
    return latest_df.select(*keys, "last.*")
