"""Small test datasets. All names, addresses and texts are synthetic, and many are deliberately malformed."""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from plantilla.schemas import (
    ASSIGNMENT_COLUMNS,
    CSV_HEADERS,
    EMPLOYEE_COLUMNS,
    RATINGS,
    REVIEW_COLUMNS,
    VERDICTS,
)
from plantilla.sources.tables import COLUMNS

SKEWED_EMAIL = "pool@test.example"
ANA_EMAIL = "ana@test.example"

_ARROW_TYPES = {
    "seq": pa.int64(),
    "cambio_id": pa.int64(),
    "archivo_id": pa.int64(),
    "horas_trabajadas": pa.int32(),
    "vigente_desde": pa.timestamp("us"),
    "recibido": pa.timestamp("us"),
}

_TITLES = [
    ("Analista", "Sistemas"),
    ("Mozo", "Compras"),
    ("Químico", "I+D/Calidad"),
    (" ", "Sistemas"),
]
_DEPARTMENTS = ["Sistemas"] * 6 + ["Compras", "I+D/Calidad"]
_DEPARTMENTS += ["007", "sistemas", "Obra=Norte 50%", "Área ", " ", "", None]
_INVALID_NUMBERS = [None, "", " ", "n/d", "3e4", "1,000"]
_INVALID_NUMBERS += [
    ".",
    "-",
    "-.5",
    "+7.",
    "1.2.3",
    "٣",
    "3000000000",
    "\t12\n",
    "1\xa0",
]
_SALARIES = [
    "14999",
    "15000",
    "29999.99",
    "30000",
    " 45000 ",
    "45001",
    "120000.5",
    "120001",
    "0",
    "-20000",
    "0030000",
]
_EDGE_CASE_EMAILS = [
    None,
    "",
    "   ",
    "\t",
    "sin-correo",
    "@",
    "a@",
    "ñ@x",
    "ÑU@x",
    "😀@x",
    "😀😀@x",
]
_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  padded ",
    'say "hi", \\ ok',
    '"',
    "back\\",
    "#hash",
    "😀",
    "e\u0301",
    "null",
    "ＡＢ",
]
_LINE_BREAKS = [
    "one\ntwo",
    "one\r\ntwo",
    "one\rtwo",
    "\r",
    "\n",
    "end\r\n",
    "wide\u2028break",
]
_EDGE_CASE_DATES = [None, "", "2025-02-30", "2024-3-7", "0000-01-01", "07/03/2025"]
_EDGE_CASE_DATES += ["2025-03-07 ", "2025-03-07\n", "2026-01-01"]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every source table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in COLUMNS.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES.get(column, pa.string())) for column in columns]
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def employee(seq: int = 1, email: str | None = ANA_EMAIL, **values) -> dict:
    defaults = {
        "nombre": "Ana",
        "departamento": "Sistemas",
        "puesto": "Analista",
        "sueldo": "35000",
        "antiguedad": "3",
    }
    return {"seq": seq, "email": email, **defaults, **values}


def assignment(seq: int = 1, email: str | None = ANA_EMAIL, **values) -> dict:
    return {
        "seq": seq,
        "email": email,
        "proyecto": "Faro",
        "horas_trabajadas": 100,
        "rol": "Apoyo",
        **values,
    }


def review(seq: int = 1, email: str | None = ANA_EMAIL, **values) -> dict:
    base = {
        "rendimiento": "Alto",
        "feedback_ultimo_mes": "Excelente. Bien.",
        "fecha_ultima_evaluacion": "2025-06-01",
    }
    return {"seq": seq, "email": email, **base, **values}


def change(
    cambio_id: int,
    operacion: str,
    effective: str,
    email: str = ANA_EMAIL,
    received: str | None = None,
    **values,
) -> dict:
    timestamps = {
        "vigente_desde": datetime.fromisoformat(effective),
        "recibido": datetime.fromisoformat(received or effective),
    }
    return {
        **employee(email=email),
        "cambio_id": cambio_id,
        "operacion": operacion,
        **timestamps,
        **values,
    }


def make_landed_files(*contents: str) -> list[dict]:
    return [
        {
            "archivo_id": file_id,
            "ruta": f"in/{file_id}",
            "recibido": datetime(2025, 10, 1),
            "contenido": content,
        }
        for file_id, content in enumerate(contents, 1)
    ]


def people(**departments: str | None) -> dict[str, list[dict]]:
    """Build valid employee, assignment and review rows for each ``name=department`` argument."""
    emails = {
        f"{name}@test.example": department for name, department in departments.items()
    }
    return {
        "empleados": [
            employee(seq, email, departamento=emails[email])
            for seq, email in enumerate(emails)
        ],
        "proyectos_empleados": [
            assignment(seq, email) for seq, email in enumerate(emails)
        ],
        "evaluaciones": [review(seq, email) for seq, email in enumerate(emails)],
    }


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all tables with nulls, ties, boundary values and near-duplicates.

    The data is skewed: one email accounts for about a third of each source's records.
    """
    generator = _EdgeCaseRowGenerator(random.Random(seed))
    changes = [generator.change(index) for index in range(-20, 280)]
    return {
        "empleados": generator.numbered(generator.employee, 300),
        "proyectos_empleados": generator.numbered(generator.assignment, 700),
        "evaluaciones": generator.numbered(generator.review, 600),
        "empleados_cambios": changes + changes[::9] + [changes[40]] * 100,
        "puestos": [
            {"puesto": title, "departamento": department}
            for title, department in _TITLES
        ],
        "empleados_csv": make_landed_files(
            *generator.csv_files(generator.employee, EMPLOYEE_COLUMNS)
        ),
        "proyectos_csv": make_landed_files(
            *generator.csv_files(generator.assignment, ASSIGNMENT_COLUMNS)
        ),
        "evaluaciones_json": make_landed_files(*generator.json_files()),
    }


class _EdgeCaseRowGenerator:
    def __init__(self, rng: random.Random):
        self.draw = rng

    def either(self, default, edge_cases: list, probability: float = 0.15):
        return (
            self.draw.choice(edge_cases)
            if self.draw.random() < probability
            else default
        )

    def numbered(self, make_row, count: int) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        rows += self.draw.sample(rows, count // 20)
        return [
            {**row, "seq": seq}
            for row, seq in zip(
                rows, self.draw.sample(range(-50, 10 * count), len(rows))
            )
        ]

    def email(self) -> str | None:
        if self.draw.random() < 1 / 3:
            return SKEWED_EMAIL
        email = f"p{self.draw.randrange(90)}@test.example"
        typos = [
            email.upper(),
            f" {email} ",
            f"{email}\xa0",
            email[1:],
            email + "x",
            email.replace("test", "tést"),
        ]
        return self.either(email, typos + _EDGE_CASE_EMAILS)

    def employee(self) -> dict:
        pick = self.draw.choice
        name = pick(
            ["Ana", "Íñigo", "ÍÑIGO ", *[f"Persona {index}" for index in range(120)]]
        )
        return {
            "nombre": self.either(name, _EDGE_CASE_TEXTS),
            "email": self.email(),
            "departamento": pick(_DEPARTMENTS),
            "puesto": self.either(
                pick(["Analista"] * 3 + ["Mozo", "Químico"]),
                [None, "", " ", "Jefe", "analista"],
            ),
            "sueldo": self.either(
                str(self.draw.randrange(28, 36) * 1000),
                _SALARIES + _INVALID_NUMBERS[:6],
                0.3,
            ),
            "antiguedad": self.either(
                str(self.draw.randrange(31)),
                _INVALID_NUMBERS + ["31", "-1", "30.9"],
                0.1,
            ),
        }

    def assignment(self) -> dict:
        project = self.draw.choice(
            ["General"] * 10 + [f"Proyecto {index}" for index in range(25)]
        )
        return {
            "email": self.email(),
            "proyecto": self.either(
                project, _EDGE_CASE_TEXTS + ["😀" * 100, "x" * 101, "a:b"], 0.1
            ),
            "horas_trabajadas": self.either(
                self.draw.choice([0, 50, 100, 250]),
                [None, -1, 251, 2**31 - 1, -(2**31)],
                0.1,
            ),
            "rol": self.either(
                self.draw.choice(["Apoyo", "Diseño"]), _EDGE_CASE_TEXTS, 0.1
            ),
        }

    def review(self) -> dict:
        text = f"{self.draw.choice(VERDICTS)}. " + " ".join(
            self.draw.choices(["BIEN", "mal", "Ñu", "e\u0301", "3x"], k=2)
        )
        review_date = datetime(2025, 1, 1) + timedelta(days=self.draw.randrange(73) * 5)
        return {
            "email": self.email(),
            "rendimiento": self.either(
                self.draw.choice([*RATINGS, "Bajo"]),
                [None, "", "bajo", "Alto ", "Sin nota"],
            ),
            "feedback_ultimo_mes": self.either(
                text,
                _EDGE_CASE_TEXTS + _LINE_BREAKS + ["Excelente", "largo " * 4000],
                0.4,
            ),
            "fecha_ultima_evaluacion": self.either(
                review_date.date().isoformat(), _EDGE_CASE_DATES
            ),
        }

    def change(self, index: int) -> dict:
        effective = datetime(2025, 1, 1) + timedelta(
            days=self.draw.randrange(37) * 10, minutes=self.draw.choice([0, 20, 1439])
        )
        delay = timedelta(
            hours=self.draw.choice([-3, 0, 168, 2000]),
            microseconds=self.draw.randrange(2),
        )
        record = self.either(self.employee(), [employee(email=self.email())], 0.4)
        return {
            **record,
            "cambio_id": index * 3,
            "operacion": self.either(
                self.draw.choice(["alta", "cambio", "cambio", "baja"]),
                [None, "BAJA", "prueba"],
                0.08,
            ),
            "vigente_desde": self.either(effective, [None], 0.04),
            "recibido": effective + delay,
        }

    def csv_files(self, make_row, columns: tuple[str, ...]) -> list[str]:
        files = [
            "",
            "\N{BYTE ORDER MARK}",
            ",".join(columns),
            ",".join(columns) + "\r\n\r\n",
        ]
        for index in range(12):
            header = self.draw.sample(columns, len(columns) - (index % 5 == 4)) + [
                "Extra",
                "extra",
            ] * (index % 4 == 0)
            buffer = io.StringIO()
            quoting = csv.QUOTE_ALL if index % 3 == 0 else csv.QUOTE_MINIMAL
            writer = csv.writer(
                buffer, quoting=quoting, lineterminator="\r\n" if index % 2 else "\n"
            )
            writer.writerow([CSV_HEADERS.get(name, name) for name in header])
            for _ in range(20):
                row = {
                    **make_row(),
                    "Extra": self.draw.choice([" 12", "-3", None]),
                    "extra": self.draw.choice(["1.5", "2"]),
                }
                fields = [str(row[name] or "").replace("\n", "") for name in header]
                writer.writerow(
                    self.either(fields, [fields[1:], fields + [""], [], [" "]], 0.1)
                )
            content = "\N{BYTE ORDER MARK}" * (index % 4 == 1) + buffer.getvalue()
            files.append(content.rstrip("\r\n") if index % 6 == 0 else content)
        return files + files[-2:]

    def json_files(self) -> list[str]:
        doc = json.dumps({"email": ANA_EMAIL})
        files = ["", " ", "[]", " [\n] ", "[{}]", "[", "null", "503 no disponible", doc]
        files += [
            f"[{doc}",
            f"[{doc}] x",
            f"[{doc}][]",
            f"[{doc},]",
            f"[{doc},1]",
            f"[{doc},null]",
            f"[[{doc}]]",
        ]
        files += [f'[{doc},"x"]', "[{'email': 'a'}]", f"[{doc}],[]"]
        for index in range(10):
            documents = []
            for _ in range(20):
                row = self.review()
                document = {
                    name: row[name]
                    for name in self.draw.sample(REVIEW_COLUMNS, self.either(4, [3]))
                }
                documents.append(
                    document
                    | self.either(
                        {},
                        [
                            {"rendimiento": 3},
                            {"origen": {"email": [1]}},
                            {"EMAIL": "x"},
                        ],
                    )
                )
            files.append(
                json.dumps(
                    documents, ensure_ascii=index % 2 == 0, indent=index % 3 or None
                )
            )
        return files + [files[-1], files[-1][:-40]]
