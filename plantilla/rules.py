"""Business rules for the employee mart."""

from dataclasses import dataclass

from plantilla.operators.shape import Band
from plantilla.schemas import CSV_HEADERS, LOAD_ORDER, MART_COLUMNS


@dataclass(frozen=True)
class Rules:
    """Row validation rules and output schema options for the mart. All ranges are inclusive.

    ``load_order`` lists the sort columns used to deduplicate by email; the row with the lowest values is kept.
    Columns missing from a source are skipped, and a source with none of them is sorted by its row values.
    ``accented_tenure`` publishes ``antiguedad`` as ``antigüedad``, for SQL that expects the export's spelling.
    """

    salary: tuple[int, int] = (15_000, 120_000)
    tenure: tuple[int, int] = (0, 30)
    hours: tuple[int, int] = (0, 250)
    salary_bands: tuple[Band, ...] = (
        Band(30_000, False, "Bajo"),
        Band(45_000, True, "Medio"),
    )
    top_salary_band: str = "Alto"
    load_order: tuple[str, ...] = (LOAD_ORDER,)
    drop_rating: bool = False
    accented_tenure: bool = False

    @property
    def employee_ranges(self) -> dict[str, tuple[int, int]]:
        return {"sueldo": self.salary, "antiguedad": self.tenure}

    @property
    def assignment_ranges(self) -> dict[str, tuple[int, int]]:
        return {"horas_trabajadas": self.hours}

    @property
    def mart_columns(self) -> tuple[str, ...]:
        return tuple(
            name
            for name in MART_COLUMNS
            if not (self.drop_rating and name == "rendimiento")
        )

    @property
    def published_names(self) -> dict[str, str]:
        """Map source column names to their published names in the mart, where they differ."""
        return dict(CSV_HEADERS) if self.accented_tenure else {}


DEFAULT_RULES = Rules()
