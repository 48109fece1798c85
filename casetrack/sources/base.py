"""The interface that a pipeline layer requires of its data source."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from casetrack.schema import Grain


class Source(Protocol):
    """A source of the municipality dimension and each disease's annual and monthly facts."""

    def municipalities(self) -> DataFrame:
        """Return the municipality dimension, with at least its code and name columns."""

    def scan_of(self, grain: Grain, disease: str) -> str:
        """Return a key shared by all diseases whose facts can be read in one scan."""

    def facts(self, grain: Grain, diseases: Sequence[str]) -> DataFrame:
        """Return the facts for diseases that share a scan, with all source columns and `doenca`."""


def group_by_scan(
    source: Source, grain: Grain, diseases: Sequence[str]
) -> list[list[str]]:
    """Group diseases by scan key, so that no table is scanned twice."""
    groups: dict[str, list[str]] = {}
    for disease in diseases:
        groups.setdefault(source.scan_of(grain, disease), []).append(disease)
    return list(groups.values())
