"""Column names, table definitions and reference lists shared by all jobs.

Stored tables keep their Portuguese column names; the constants here provide English aliases.
"""

from dataclasses import dataclass
from enum import StrEnum

CODE = "codigo_municipio"
NAME = "nome_municipio"
YEAR = "ano"
MONTH = "mes"
ROLE = "tipo_municipio"
DISEASE = "doenca"
STATE = "uf"
REGION = "regiao"
CASES = "casos"
ANNUAL_CASES = "casos_ano"
MONTHLY_CASES = "casos_mes"
TOTAL_CASES = "total_casos"
INHABITANTS = "habitantes"
AGE_BAND = "faixa"
RANK = "posicao"

# The roles in which a case is attributed to a municipality. Each role covers the same patients,
# so summing across roles would double count.
RESIDENCE = "residencia"
NOTIFICATION = "notificacao"
INFECTION = "infeccao"
ROLES = (RESIDENCE, NOTIFICATION, INFECTION)

# Labels for rollup rows: all values of a dimension, and the national total.
ALL = "TODOS"
COUNTRY = "BR"

# The monitored diseases in load order, with their display labels.
DISEASE_LABELS = {
    "botulismo": "Botulismo",
    "chagas": "Chagas",
    "colera": "Cólera",
    "dengue_antigo": "Dengue (antigo)",
    "dengue": "Dengue",
    "esquistossomose": "Esquistossomose",
    "febre_tifoide": "Febre Tifoide",
    "hepatites": "Hepatites",
    "malaria": "Malária",
    "toxo_congenita": "Toxoplasmose Congênita",
    "toxo_gestacional": "Toxoplasmose Gestacional",
}
DISEASES = tuple(DISEASE_LABELS)

# The dengue notification form changed in 2014, so its full history spans two sources.
DENGUE_SOURCES = ("dengue_antigo", "dengue")
# Sources that do not record case outcomes. Their death counts are unknown, not zero.
SOURCES_WITHOUT_OUTCOMES = ("hepatites",)

# The standard breakdown counters of an annual source, by dimension, in silver column order.
COUNTERS_BY_DIMENSION = {
    "faixa_etaria": (
        "faixa_etaria_1_ano",
        "faixa_etaria_1_4",
        "faixa_etaria_5_9",
        "faixa_etaria_10_14",
        "faixa_etaria_15_19",
        "faixa_etaria_20_39",
        "faixa_etaria_40_59",
        "faixa_etaria_60_64",
        "faixa_etaria_65_69",
        "faixa_etaria_70_79",
    ),
    "sexo": ("sexo_masculino", "sexo_feminino"),
    "raca": (
        "raca_branca",
        "raca_preta",
        "raca_parda",
        "raca_amarela",
        "raca_indigena",
    ),
    "evolucao": (
        "evolucao_cura",
        "evolucao_obito_pelo_agravo_notificado",
        "evolucao_obito_por_outra_causa",
        "evolucao_obito_em_investigacao",
    ),
    "zona": ("zona_urbana", "zona_rural"),
}
COUNTERS = tuple(name for names in COUNTERS_BY_DIMENSION.values() for name in names)
AGE_BANDS = COUNTERS_BY_DIMENSION["faixa_etaria"]
DEATHS = "evolucao_obito_pelo_agravo_notificado"
DEATHS_UNDER_INVESTIGATION = "evolucao_obito_em_investigacao"

# Source-to-silver column name mapping for the counters that are renamed.
RENAMED_COUNTERS = {
    "faixa_etaria_1_ano": "faixa_etaria_menor_1",
    "evolucao_obito_pelo_agravo_notificado": "evolucao_obito_agravo",
    "evolucao_obito_por_outra_causa": "evolucao_obito_outra",
    "evolucao_obito_em_investigacao": "evolucao_obito_investigacao",
}

# Maximum length of each key column in the monthly silver and gold tables.
KEY_WIDTHS = {CODE: 10, YEAR: 4, MONTH: 2}


def silver_name(counter: str) -> str:
    """Return the silver column name for a source counter."""
    return RENAMED_COUNTERS.get(counter, counter)


class Grain(StrEnum):
    """The time granularity of a fact table."""

    ANNUAL = "anual"
    MONTHLY = "mensal"

    @property
    def keys(self) -> tuple[str, ...]:
        """The string key columns at this grain."""
        return (CODE, YEAR, ROLE) if self is Grain.ANNUAL else (CODE, YEAR, MONTH, ROLE)

    @property
    def cases(self) -> str:
        """The column that holds the case count."""
        return ANNUAL_CASES if self is Grain.ANNUAL else MONTHLY_CASES

    def table_name(self, disease: str) -> str:
        """Return the name of a disease's fact table at this grain."""
        return f"{disease}_{self}"


@dataclass(frozen=True)
class Period:
    """An inclusive range of surveillance years."""

    first: int = 2007
    last: int = 2025

    def __post_init__(self) -> None:
        if not 1000 <= self.first <= self.last <= 9999:
            raise ValueError(
                f"not a range of four-digit years: {self.first} to {self.last}"
            )

    @property
    def years(self) -> range:
        """The years in the period, in ascending order."""
        return range(self.first, self.last + 1)


DEFAULT_PERIOD = Period()
