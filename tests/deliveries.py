"""Test delivery builders. All locations, counts and data quality issues are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from casetrack.operators.geography import STATES_BY_REGION
from casetrack.schema import (
    AGE_BANDS,
    COUNTERS,
    COUNTERS_BY_DIMENSION,
    DISEASE_LABELS,
    DISEASES,
)
from casetrack.sources.folder import DEDICATED_ANNUAL_TABLES

TEXT = pa.string()
DOUBLE = pa.float64()
INT = pa.int32()
LONG = pa.int64()
TIMESTAMP = pa.timestamp("us", "UTC")
HOME, ELSEWHERE = "residencia", "notificacao"


def _annual_schema(count_type, exclude=(), extra=()):
    count_cols = [
        name for name in ("casos_ano", *COUNTERS, *extra) if name not in exclude
    ]
    key_cols = ["codigo_municipio", "ano", "tipo_municipio"]
    return dict.fromkeys(key_cols, TEXT) | dict.fromkeys(count_cols, count_type)


_MONTHLY_KEYS = dict.fromkeys(
    ["doenca", "codigo_municipio", "ano", "mes", "tipo_municipio"], TEXT
)
SCHEMAS = {
    "municipio": {
        "codigo_municipio": TEXT,
        "nome_municipio": TEXT,
        "latitude": DOUBLE,
        "longitude": DOUBLE,
        "codigo_sucessor": TEXT,
    },
    "dengue_anual": _annual_schema(
        DOUBLE, extra=["faixa_etaria_80_mais", "sexo_ignorado"]
    ),
    "hepatites_anual": _annual_schema(
        INT, COUNTERS_BY_DIMENSION["evolucao"], ["virus_a"]
    ),
    "toxo_gestacional_anual": _annual_schema(
        pa.decimal128(12, 2), ["faixa_etaria_1_ano", "sexo_masculino"]
    ),
    "outras_anual": {"doenca": TEXT} | _annual_schema(DOUBLE),
    "notif_mensal": _MONTHLY_KEYS | {"casos_mes": DOUBLE, "casos_confirmados": INT},
    "revisao_mensal": {"id_revisao": LONG}
    | _MONTHLY_KEYS
    | {
        "operacao": TEXT,
        "casos_mes": LONG,
        "emitido_em": TIMESTAMP,
        "recebido_em": TIMESTAMP,
    },
    "populacao": {"codigo_municipio": TEXT, "ano": INT, "habitantes": LONG},
    "populacao_faixa": {
        "codigo_municipio": TEXT,
        "ano": INT,
        "faixa": TEXT,
        "habitantes": LONG,
    },
    "divisa": {"codigo_a": TEXT, "codigo_b": TEXT},
    "estado": {"codigo_uf": TEXT, "uf": TEXT, "regiao": TEXT},
    "doenca_registro": {"doenca": TEXT, "rotulo": TEXT, "ordem": LONG},
}

SMALL_DISEASES = ("colera", "dengue", "toxo_gestacional")
SMALL_TABLES = {
    "municipio": [
        (" 355030 ", " SÃO PAULO "),
        ("330455", "RIO DE JANEIRO"),
        ("351510", "EMBU-GUAÇU"),
        ("251040", "OLHO D'ÁGUA"),
        ("530010", "brasília"),
    ],
    "dengue_anual": [
        ("355030", "2007", HOME, 10, 1),
        (" 355030 ", "2007", HOME, 5, None),
        ("355030", "2025", HOME, 7.9, 0),
        ("355030", "2025", ELSEWHERE, 100, 9),
        ("330455", "2006", HOME, 1000, 0),
        ("330455", "2026", HOME, 1000, 0),
        ("330455", "2020", HOME, 22, 2),
        ("351510", "2020", HOME, None, None),
        ("990000", "2020", HOME, 3, 0),
        (None, "2020", HOME, 2, 0),
    ],
    "toxo_gestacional_anual": [("251040", "2020", HOME, 4)],
    "outras_anual": [("colera", "355030", "2020", ELSEWHERE, 1, 0)],
    "notif_mensal": [
        ("dengue", "355030", "2007", "01", HOME, 6),
        ("dengue", "355030", "2007", "1", HOME, 4),
        ("dengue", "355030", "2007", "12", HOME, 3),
        ("dengue", "355030", "2007", "12.0", HOME, 2),
        ("dengue", "355030", "2007", "12", ELSEWHERE, 50),
        ("dengue", "990000", "2020", None, HOME, 3),
        ("toxo_gestacional", "251040", "2020", "06", HOME, 4),
    ],
}


def to_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow table with the named table's schema. Omitted trailing values become null."""
    columns = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def write_delivery(folder: Path, **tables) -> str:
    """Write the given tables plus the state and disease lookups. All other tables are empty."""
    lookups = {
        "estado": [
            (str(code), state, region)
            for region, states in STATES_BY_REGION.items()
            for code, state in states.items()
        ],
        "doenca_registro": [
            (*entry, n) for n, entry in enumerate(DISEASE_LABELS.items(), 1)
        ],
    }
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, (lookups | tables).get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_small_delivery(folder: Path, **overrides) -> str:
    """Write a delivery small enough to compute the expected results by hand."""
    return write_delivery(folder, **SMALL_TABLES | overrides)


def write_dirty_delivery(folder: Path, seed: int = 1) -> str:
    """Write a random delivery that covers every known data quality issue.

    The data is skewed: one municipality code appears in about a third of the rows.
    """
    return write_delivery(folder, **_DirtyTableGenerator(seed).tables())


class _DirtyTableGenerator:
    CODES = [
        f"{state}{serial:07d}" for state in (35, 33, 29, 99) for serial in range(1, 7)
    ]
    LONG_CODES = ["3500000071", "35000000712", "35000000713"]
    ODD_CODES = [
        None,
        "",
        " ",
        "0",
        "7",
        "\t350000002\u00a0",
        "410000009",
        "é1",
        *LONG_CODES,
    ]
    ODD_YEARS = [
        None,
        "2006",
        "2026",
        "2015.0",
        "2019.0",
        "2025.0",
        "201",
        "IGN",
        " 2024",
        "2024 ",
    ]
    ODD_MONTHS = [None, "1", "9", "1.0", "12.0", " 3", "00", "13", "IGN", ""]
    ODD_ROLES = [None, ELSEWHERE, ELSEWHERE, "infeccao", "Residencia", "residencia "]
    NAMES = [
        None,
        "",
        "\u2003",
        "POÇO D'ORIM-AÇU DO SUL",
        " vila  nova km 12b\t",
        "SA\u0303O JOSE\u0301",
        'o "alto"; velho, \\ novo',
        "linha\nquebrada\r\nfim",
        "#1",
        "longo " * 900,
    ]

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        choice = self.random.choice
        other_diseases = [
            name
            for name in DISEASES
            if name not in (*DEDICATED_ANNUAL_TABLES, "colera")
        ]
        tables = {
            "municipio": self._places(),
            "dengue_anual": [self._annual("dengue_anual") for _ in range(500)],
            "hepatites_anual": [self._annual("hepatites_anual") for _ in range(150)],
            "toxo_gestacional_anual": [
                self._annual("toxo_gestacional_anual") for _ in range(100)
            ],
            "outras_anual": [
                (choice(other_diseases), *self._annual("outras_anual"))
                for _ in range(400)
            ],
            "notif_mensal": [
                (*self._month_key(), self._count(DOUBLE), self._count(INT))
                for _ in range(3000)
            ],
            "revisao_mensal": [
                self._revision(n) for n in self.random.sample(range(-99, 900), 800)
            ],
            "divisa": [
                (self._code() or "", choice(self.CODES + ["5"])) for _ in range(45)
            ],
        }
        with_duplicates = {name: rows + rows[::9] for name, rows in tables.items()}
        return with_duplicates | {
            "populacao": self._estimates(),
            "populacao_faixa": self._by_age(),
        }

    def _mostly(self, default, edge_cases):
        return (
            self.random.choice(edge_cases) if self.random.random() < 0.15 else default
        )

    def _code(self):
        code = (
            self.CODES[0]
            if self.random.random() < 0.38
            else self.random.choice(self.CODES)
        )
        return self._mostly(code, self.ODD_CODES)

    def _year(self, first_year=2007):
        year = self.random.choice([2024, self.random.randint(first_year, 2025)])
        return self._mostly(str(year), self.ODD_YEARS)

    def _count(self, dtype):
        count = int(self.random.lognormvariate(1.5, 1.8))
        edge_cases = [None, 0, -3]
        if dtype == DOUBLE:
            edge_cases += [math.nan, -0.0, 0.9, 2.9, -1.5]
        elif pa.types.is_decimal(dtype):
            edge_cases += [Decimal("0.90"), Decimal("2.90"), Decimal("-1.50")]
        return self._mostly(count, edge_cases)

    def _annual(self, table):
        counts = [
            self._count(dtype) for dtype in SCHEMAS[table].values() if dtype != TEXT
        ]
        return (self._code(), self._year(), self._mostly(HOME, self.ODD_ROLES), *counts)

    def _month_key(self, first_year=2007):
        return (
            self._mostly(
                "dengue", ["dengue_antigo", "dengue_antigo", "malaria", "chagas"]
            ),
            self._code(),
            self._year(first_year),
            self._mostly(f"{self.random.randint(1, 12):02d}", self.ODD_MONTHS),
            self._mostly(HOME, self.ODD_ROLES),
        )

    def _revision(self, revision_id):
        issued_at = datetime(2023, 1, 1, tzinfo=UTC) + timedelta(
            self.random.randrange(0, 1250, 15)
        )
        delay = timedelta(hours=self.random.choice([-1, 0, 2, 168, 168.001, 900]))
        count = self._mostly(self.random.choice([4, 5, 30]), [None, 0, -2])
        operation = self._mostly("U", ["D", "D", "I"])
        return (
            revision_id,
            *self._month_key(2023),
            operation,
            count,
            issued_at,
            issued_at + delay,
        )

    def _places(self):
        return [
            (
                code,
                self.random.choice(self.NAMES),
                self._mostly(
                    self.random.uniform(-12, -10), [None, math.nan, 95.0, -0.0, -11.5]
                ),
                self._mostly(
                    self.random.uniform(-50, -48), [None, math.nan, -4e5, -49.0]
                ),
                self.random.choice(
                    [None, None, " ", "88", f" {self._code()}", self._code()]
                ),
            )
            for code in self.CODES[:-2] + self.CODES[:3] + self.ODD_CODES[::2]
        ]

    def _estimates(self):
        return [
            (
                code,
                year,
                self._mostly(self.random.choice([900, 16_667, 100_000]), [None, 0, -5]),
            )
            for code in [*self.CODES[:-3], "0", " 330000001"]
            for year in self.random.sample(range(2000, 2028), 4)
        ]

    def _by_age(self):
        bands = [*AGE_BANDS, "faixa_etaria_80_mais"]
        return [
            (code, year, band, n)
            for band in bands
            for code, year, n in self._estimates()
        ]
