"""Jobs that run several layers in order. Each layer reads the stored upstream layer."""

from collections.abc import Sequence

from casetrack.plans.bronze import load_bronze, resume_bronze
from casetrack.plans.gold import build_gold, check_annual_totals
from casetrack.plans.report import Report
from casetrack.plans.silver import build_silver
from casetrack.plans.warehouse import Layer, Warehouse
from casetrack.schema import DEFAULT_PERIOD, Grain, Period
from casetrack.sources.base import Source

ALL_STAGES = "all"
DERIVED_LAYERS = (Layer.SILVER, Layer.GOLD)
REFRESH_STAGES = (*Layer, ALL_STAGES)
REBUILD_STAGES = (*DERIVED_LAYERS, ALL_STAGES)


def refresh(
    warehouse: Warehouse,
    source: Source,
    stage: str = ALL_STAGES,
    period: Period = DEFAULT_PERIOD,
    strict: bool = False,
) -> Report:
    """Refresh one layer, or all three, fully overwriting each table.

    A failed table and its downstream tables keep their existing rows; all others are refreshed.
    """
    _validate_stage(stage, REFRESH_STAGES)
    if stage in DERIVED_LAYERS:
        return rebuild(warehouse, stage, strict)
    bronze_report = load_bronze(warehouse, source, period)
    return (
        bronze_report
        if stage == Layer.BRONZE
        else _build_derived_layers(warehouse, bronze_report, strict)
    )


def rebuild(
    warehouse: Warehouse, stage: str = ALL_STAGES, strict: bool = False
) -> Report:
    """Rebuild silver, gold or both from stored tables, without reading a source system."""
    _validate_stage(stage, REBUILD_STAGES)
    if stage == Layer.SILVER:
        return build_silver(warehouse, strict=strict)
    if stage == Layer.GOLD:
        return build_gold(warehouse, strict=strict)
    return _build_derived_layers(warehouse, Report(), strict)


def recover(
    warehouse: Warehouse,
    source: Source,
    period: Period = DEFAULT_PERIOD,
    strict: bool = False,
) -> Report:
    """Resume an initial refresh that was interrupted at any point, and reconcile gold totals."""
    report = _build_derived_layers(
        warehouse, resume_bronze(warehouse, source, period), strict
    )
    if not report.failures:
        check_annual_totals(warehouse)
    return report


def reload_disease(
    warehouse: Warehouse,
    source: Source,
    disease: str,
    period: Period = DEFAULT_PERIOD,
    strict: bool = False,
) -> Report:
    """Reload one disease in all layers, without rewriting any other disease's files."""
    tables = [grain.table_name(disease) for grain in Grain]
    return _build_derived_layers(
        warehouse, load_bronze(warehouse, source, period, tables), strict, [disease]
    )


def _build_derived_layers(
    warehouse: Warehouse,
    bronze_report: Report,
    strict: bool,
    diseases: Sequence[str] | None = None,
) -> Report:
    failed_tables = {outcome.table for outcome in bronze_report.failures}
    silver_report = build_silver(
        warehouse, diseases=diseases, strict=strict, stale=failed_tables
    )
    gold_report = build_gold(
        warehouse,
        diseases=diseases,
        strict=strict,
        stale=silver_report.stale(Layer.SILVER),
    )
    return bronze_report + silver_report + gold_report


def _validate_stage(stage: str, valid_stages: Sequence[str]) -> None:
    if stage not in valid_stages:
        raise ValueError(
            f"unknown stage {stage!r}; choose from {', '.join(valid_stages)}"
        )
