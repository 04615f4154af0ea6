"""Raw workforce tables, stored as ``<name>.parquet`` files or directories under one data directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from plantilla import schemas
from plantilla.operators.columns import require_inputs

EMPLOYEES = "empleados"
ASSIGNMENTS = "proyectos_empleados"
REVIEWS = "evaluaciones"
CHANGES = "empleados_cambios"
TITLES = "puestos"
EMPLOYEE_FILES = "empleados_csv"
ASSIGNMENT_FILES = "proyectos_csv"
REVIEW_FILES = "evaluaciones_json"

COLUMNS = {
    EMPLOYEES: (schemas.LOAD_ORDER, *schemas.EMPLOYEE_COLUMNS),
    ASSIGNMENTS: (schemas.LOAD_ORDER, *schemas.ASSIGNMENT_COLUMNS),
    REVIEWS: (schemas.LOAD_ORDER, *schemas.REVIEW_COLUMNS),
    CHANGES: schemas.CHANGE_COLUMNS,
    TITLES: ("puesto", "departamento"),
    EMPLOYEE_FILES: schemas.LANDED_FILE_COLUMNS,
    ASSIGNMENT_FILES: schemas.LANDED_FILE_COLUMNS,
    REVIEW_FILES: schemas.LANDED_FILE_COLUMNS,
}


class Tables:
    """Lazily loads tables from a data directory and validates that they have the required columns."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def stored(self, name: str) -> DataFrame:
        """Read a table without validation, keeping any extra columns."""
        return self.spark.read.parquet(self.path(name))

    def read(self, *names: str) -> dict[str, DataFrame]:
        """Read the required columns of the named tables, reporting all missing columns in a single error."""
        tables = {name: self.stored(name) for name in names}
        require_inputs({name: (df, COLUMNS[name]) for name, df in tables.items()})
        return {name: df.select(*COLUMNS[name]) for name, df in tables.items()}

    def table(self, name: str) -> DataFrame:
        return self.read(name)[name]

    @cached_property
    def sources(self) -> dict[str, DataFrame]:
        """The employees, assignments and reviews DataFrames, in that order, keyed by table name."""
        return self.read(EMPLOYEES, ASSIGNMENTS, REVIEWS)

    @cached_property
    def employees(self) -> DataFrame:
        return self.table(EMPLOYEES)

    @cached_property
    def assignments(self) -> DataFrame:
        return self.table(ASSIGNMENTS)

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table(REVIEWS)

    @cached_property
    def changes(self) -> DataFrame:
        return self.table(CHANGES)
