"""Tests that column packing is lossless and reduces shuffle size in the silver and gold layers."""

import pytest
from pyspark.sql import DataFrame

from casetrack.operators import totals
from casetrack.operators.compact import ColumnPacker, pack_digits, unpack_digits
from casetrack.operators.conform import with_names_for_storage, with_municipality_names
from casetrack.schema import CODE, NAME, ROLE
from casetrack.session import create_literal_df
from tests.support import collect_row_counts

NUM_TASKS = 4
# Synthetic edge cases: strings that would collide or fail when cast to a number.
ODD_CODES = [
    None,
    "",
    " ",
    "0",
    "00",
    "7",
    "07",
    "7 ",
    "7\n",
    "+7",
    "-7",
    "7.0",
    "٧",
    "IGN",
]
ODD_CODES += ["9" * 18, "9" * 19, "0" * 18, "0" * 19]


@pytest.fixture(autouse=True)
def as_if_many_codes(monkeypatch):
    monkeypatch.setattr("casetrack.operators.joins.DICTIONARY_BYTES", 0)
    monkeypatch.setattr("casetrack.operators.totals.GATHERED_ROWS", 0)
    for module in ("conform", "totals"):
        monkeypatch.setattr(
            f"casetrack.operators.{module}.tasks_for", lambda *_: NUM_TASKS
        )


@pytest.fixture
def monthly(spark):
    return spark.range(200_000, numPartitions=2).selectExpr(
        f"string(110000000 + pmod(hash(id, 0), 1000) * 400009) {CODE}",
        "string(2007 + pmod(hash(id, 1), 19)) ano",
        "lpad(1 + pmod(hash(id, 2), 12), 2, '0') mes",
        f"if(pmod(hash(id, 3), 2) = 0, 'residencia', 'notificacao') {ROLE}",
        "bigint(pmod(hash(id, 4), 12)) casos_mes",
        "'dengue' doenca",
    )


@pytest.fixture
def names(spark):
    codes = spark.range(1000, numPartitions=1)
    return codes.selectExpr(
        f"string(110000000 + id * 400009) {CODE}", f"'Vila ' || id {NAME}"
    )


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return the total shuffle bytes written."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(n)) for n in range(children.size())
        )
        return child_bytes + (metric.get().value() if metric.isDefined() else 0)

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return sum_shuffle_bytes(execution.executedPlan())


def test_with_names_for_storage_shuffles_less_than_half_of_unpacked_bytes(
    monthly, names
):
    baseline_bytes = measure_shuffle_bytes(monthly.repartition(NUM_TASKS, CODE))
    assert (
        0
        < measure_shuffle_bytes(with_names_for_storage(monthly, names))
        < baseline_bytes / 2
    )


def test_monthly_gold_shuffles_less_than_two_thirds_of_unpacked_bytes(
    spark, monthly, names, tmp_path
):
    with_names_for_storage(monthly, names).write.parquet(
        path := str(tmp_path / "silver")
    )
    silver = spark.read.parquet(path)
    baseline_bytes = measure_shuffle_bytes(
        totals.filter_residents(silver).drop(ROLE).repartition(NUM_TASKS, CODE)
    )
    assert (
        0
        < measure_shuffle_bytes(totals.cases_monthly(silver, gather=True))
        < baseline_bytes * 2 / 3
    )


@pytest.mark.parametrize("count", [300, 10**15], ids=["all sampled", "none sampled"])
def test_packing_round_trips_counts_and_labels(spark, count):
    counts = [None, 0, 1, 15, 16, -1, -17, 2**63 - 1, -(2**63)]
    labels = [*ODD_CODES, *map(str, range(2000, 2042))]
    rows = [
        (labels[n % 60], None, *(counts[(n + k) % 9] for k in range(20)), labels[n % 7])
        for n in range(300)
    ]
    count_fields = ", ".join(f"count_{k} bigint" for k in range(20))
    facts = create_literal_df(
        spark, rows, f"many string, none string, {count_fields}, few string"
    )
    packer = ColumnPacker(facts, count, kept=[])
    unpacked = packer.unpack(packer.pack(facts).repartition(NUM_TASKS))
    assert unpacked.dtypes == facts.dtypes
    assert collect_row_counts(unpacked) == collect_row_counts(facts)


def test_numerically_equal_codes_remain_distinct_join_keys(spark):
    rows = [(code, n) for n, code in enumerate(ODD_CODES)]
    facts = create_literal_df(spark, rows, f"{CODE} string, casos_mes bigint")
    assert collect_row_counts(
        unpack_digits(pack_digits(facts, CODE, "n"), CODE, "n")
    ) == collect_row_counts(facts)
    names_df = facts.selectExpr(CODE, f"string(casos_mes) {NAME}")
    assert collect_row_counts(
        with_names_for_storage(facts, names_df)
    ) == collect_row_counts(with_municipality_names(facts, names_df))
