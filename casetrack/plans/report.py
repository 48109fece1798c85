"""Per-table job results, with control totals computed from the written data."""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from enum import StrEnum

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from casetrack.errors import CasetrackError, MissingColumnsError, RunFailedError
from casetrack.plans.warehouse import Layer
from casetrack.schema import DISEASE, Grain
from casetrack.session import create_literal_df, run_concurrently

log = logging.getLogger(__name__)

# Data or storage errors that affect a single table. Jobs report them and continue.
TABLE_ERRORS = (CasetrackError, PySparkException, Py4JJavaError, FileExistsError)

_REPORT_SCHEMA = (
    "camada string, tabela string, status string, linhas bigint, casos bigint, "
    "detalhe string, colunas_ausentes string"
)


class Status(StrEnum):
    """Status of a table after a job or an audit."""

    OK = "OK"
    SKIPPED = "SKIP"
    MISSING = "FALTA"
    FAILED = "ERRO"


@dataclass(frozen=True)
class Outcome:
    """Result for a single table in a report."""

    layer: Layer
    table: str
    status: Status
    rows: int | None = None
    cases: int | None = None
    detail: str = ""
    missing_columns: str = ""

    @classmethod
    def failure(cls, layer: Layer, table: str, error: Exception) -> "Outcome":
        """Create a failed outcome from the error raised while processing a table."""
        missing = error.columns if isinstance(error, MissingColumnsError) else ()
        cause = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        detail = cause.strip().partition("\n")[0]
        return cls(
            layer,
            table,
            Status.FAILED,
            detail=detail,
            missing_columns=",".join(missing),
        )

    def __str__(self) -> str:
        row_summary = "" if self.rows is None else f"{self.rows:,} rows"
        return f"{self.status:5} {self.layer}.{self.table} {row_summary or self.detail}".rstrip()


@dataclass(frozen=True)
class Report:
    """Collection of the table outcomes of a job."""

    outcomes: tuple[Outcome, ...] = ()

    @classmethod
    def logged(cls, outcomes: Iterable[Outcome]) -> "Report":
        """Create a report and log each of its outcomes."""
        report = cls(tuple(outcomes))
        for outcome in report:
            log.log(
                logging.ERROR if outcome.status is Status.FAILED else logging.INFO,
                "%s",
                outcome,
            )
        return report

    def __iter__(self) -> Iterator[Outcome]:
        return iter(self.outcomes)

    def __add__(self, other: "Report") -> "Report":
        return Report(self.outcomes + other.outcomes)

    @property
    def failures(self) -> list[Outcome]:
        """Outcomes of failed or missing tables. The run has failed if there are any."""
        return [
            outcome
            for outcome in self
            if outcome.status in (Status.FAILED, Status.MISSING)
        ]

    def stale(self, layer: Layer) -> set[str]:
        """Return the tables in `layer` that the job should have refreshed but did not."""
        return {o.table for o in self if o.layer is layer and o.status is not Status.OK}

    def require_success(self) -> "Report":
        """Return this report, or raise `RunFailedError` if it contains failures."""
        if self.failures:
            raise RunFailedError("; ".join(map(str, self.failures)))
        return self

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the report to a DataFrame with one row per outcome."""
        return create_literal_df(
            spark, [astuple(outcome) for outcome in self], _REPORT_SCHEMA
        )


def run_steps(
    spark: SparkSession, steps: Iterable[Callable[[], list[Outcome]]]
) -> Report:
    """Run independent steps concurrently, then log their outcomes and return them as a report."""
    return Report.logged(
        o for outcomes in run_concurrently(spark, steps) for o in outcomes
    )


def count_by_disease(
    df: DataFrame, layer: Layer, grain: Grain, diseases: Sequence[str]
) -> list[Outcome]:
    """Return an outcome per disease, counting the newly written rows and cases in a single pass."""
    has_cases = grain.cases in map(str.lower, df.columns)
    cases = col(grain.cases) if has_cases else lit(None).cast("bigint")
    agg_rows = df.groupBy(DISEASE).agg(count("*"), F.sum(cases)).collect()
    totals = {
        disease: (row_count, case_count) for disease, row_count, case_count in agg_rows
    }
    return [
        Outcome(
            layer, grain.table_name(disease), Status.OK, *totals.get(disease, (0, None))
        )
        for disease in diseases
    ]
