"""Municipality geography: coordinates, and the state and region derived from the code prefix."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    struct,
    substring,
    when,
)

from casetrack.functions.text import strip
from casetrack.schema import ALL, CODE, COUNTRY, REGION, STATE
from casetrack.session import create_literal_df

STATE_CODE = "codigo_uf"

# Brazil's official two-digit state codes and abbreviations, by region.
STATES_BY_REGION = {
    "Norte": {11: "RO", 12: "AC", 13: "AM", 14: "RR", 15: "PA", 16: "AP", 17: "TO"},
    "Nordeste": {
        21: "MA",
        22: "PI",
        23: "CE",
        24: "RN",
        25: "PB",
        26: "PE",
        27: "AL",
        28: "SE",
        29: "BA",
    },
    "Sudeste": {31: "MG", 32: "ES", 33: "RJ", 35: "SP"},
    "Sul": {41: "PR", 42: "SC", 43: "RS"},
    "Centro-Oeste": {50: "MS", 51: "MT", 52: "GO", 53: "DF"},
}


def build_official_states(spark: SparkSession) -> DataFrame:
    """Build the state lookup table for source systems that do not provide one."""
    rows = [
        (str(code), state, region)
        for region, states in STATES_BY_REGION.items()
        for code, state in states.items()
    ]
    return create_literal_df(
        spark, rows, f"{STATE_CODE} string, {STATE} string, {REGION} string"
    )


def in_official_area(region: str | None, state: str | None) -> Column:
    """Return a code-prefix predicate for a region and state that can be pushed down to a scan."""
    if region is None and state is None:
        return lit(True)
    predicates = [
        col(CODE).startswith(str(code))
        for region_name, states in STATES_BY_REGION.items()
        for code, state_abbr in states.items()
        if region in (None, region_name) and state in (None, state_abbr)
    ]
    return reduce(or_, predicates, lit(False))


def with_geography(df: DataFrame, states: DataFrame) -> DataFrame:
    """Add `uf` and `regiao`, both null if the code prefix matches no state.

    `states` has one row per two-character prefix, 27 in all, so it is always broadcast.
    """
    return (
        df.withColumn(STATE_CODE, substring(CODE, 1, 2))
        .join(broadcast(states.select(STATE_CODE, STATE, REGION)), STATE_CODE, "left")
        .drop(STATE_CODE)
    )


def get_coordinates(municipalities: DataFrame) -> DataFrame:
    """Return the valid `latitude` and `longitude` per code, deduplicated to the smallest pair."""
    return (
        municipalities.where(col("latitude").between(-90, 90))
        .where(col("longitude").between(-180, 180) & col(CODE).isNotNull())
        .groupBy(strip(CODE).alias(CODE))
        .agg(F.min(struct("latitude", "longitude")).alias("position"))
        .select(CODE, "position.*")
    )


def explode_area_levels(*levels: str) -> Column:
    """Explode into a country row, plus one row per area level if the first level is not null."""
    has_area = col(levels[0]).isNotNull()
    country = lit(COUNTRY)
    return explode(when(has_area, array(country, *levels)).otherwise(array(country)))


def explode_with_rollup(column: str) -> Column:
    """Explode into one row for the column's value as a string and one for the `ALL` rollup."""
    return explode(array(col(column).cast("string"), lit(ALL)))
