"""Synthetic sources of any size for load tests. All three share the same emails, so every row joins into the mart."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    date_sub,
    format_string,
    inline,
    lit,
    map_from_arrays,
    min_by,
    struct,
    when,
)

from plantilla.functions.draws import UniformSampler
from plantilla.operators.clean import drop_blank_keys
from plantilla.operators.shape import rename_columns
from plantilla.plans.ingest import publish_landing_folders
from plantilla.schemas import (
    CSV_HEADERS,
    EMPLOYEE_COLUMNS,
    KEY,
    LOAD_ORDER,
    RATINGS,
    VERDICTS,
    typed_schema,
)
from plantilla.sources.files import (
    scan_csv,
    scan_json,
    write_csv,
    write_json,
    write_json_arrays,
)
from plantilla.sources.tables import ASSIGNMENTS, EMPLOYEES, REVIEWS, Tables
from plantilla.workspace import make_scratch_path

DEFAULT_SEED = 42
DEFAULT_AS_OF_DATE = date(2026, 1, 1)

# Value domains for the sample data: titles by department, projects, roles and inclusive ranges.
TITLES_BY_DEPARTMENT = {
    "Ventas": ("Comercial", "Jefe de Ventas", "Account Manager"),
    "IT": ("Desarrollador", "DevOps", "Arquitecto de Software"),
    "RRHH": ("Técnico RRHH", "Responsable de Formación"),
    "Marketing": ("Content Manager", "Analista Digital", "Community Manager"),
    "Finanzas": ("Contable", "Analista Financiero", "Controller"),
    "Operaciones": ("Coordinador", "Jefe de Proyecto", "Analista de Procesos"),
}
PROJECTS = ("Alpha", "Beta", "Gamma", "Delta", "Omega", "Nexus")
ROLES = ("Desarrollador", "Analista", "Líder técnico", "Consultor", "Soporte")
SALARY_RANGE = (22_000, 65_000)
TENURE_RANGE = (0, 15)
HOURS_RANGE = (80, 180)
REVIEW_AGE_IN_DAYS = (5, 90)
EMAIL_FORMAT = "empleado%04d@corp.example"

# Two rows that cleansing must reject: a conflicting duplicate of the first email and an incomplete, inactive record.
DIRTY_EMPLOYEES = (
    ("Duplicado Test", EMAIL_FORMAT % 1, "IT", "Desarrollador", 35_000, 2),
    (None, "incompleto@corp.example", "Ventas", None, 0, 0),
)

_GIVEN_NAMES = (
    "Aitana",
    "Bruno",
    "Carmela",
    "Darío",
    "Elvira",
    "Fermín",
    "Gala",
    "Íñigo",
    "Leire",
    "Nicolás",
)
_SURNAMES = (
    "Abedul",
    "Brezal",
    "Cañizo",
    "Encinar",
    "Fresnedo",
    "Jarales",
    "Nogueral",
    "Olmedal",
    "Tomillar",
)
_ACTIONS = ("Organiza", "Documenta", "Revisa", "Prepara", "Coordina", "Explica")
_SUBJECTS = (
    "la planificación",
    "los informes",
    "las entregas",
    "la formación",
    "el presupuesto",
    "las reuniones",
)

_ROWS_PER_TASK = 1_000_000


def generate_employees(
    spark: SparkSession, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``n`` valid employees, each with a job title that belongs to their department."""
    rng = UniformSampler(seed, col("id"))
    name_parts = [
        rng.choice("nombre", _GIVEN_NAMES),
        rng.choice("primero", _SURNAMES),
        rng.choice("segundo", _SURNAMES),
    ]
    title_map = map_from_arrays(
        lit(list(TITLES_BY_DEPARTMENT)),
        array(*[lit(list(titles)) for titles in TITLES_BY_DEPARTMENT.values()]),
    )
    employees = _generate_ids(spark, n).withColumn(
        "departamento", rng.choice("departamento", list(TITLES_BY_DEPARTMENT))
    )
    return employees.select(
        concat_ws(" ", *name_parts).alias("nombre"),
        _email(),
        "departamento",
        rng.choice("puesto", title_map[col("departamento")]).alias("puesto"),
        rng.integer("sueldo", *SALARY_RANGE).alias("sueldo"),
        rng.integer("antiguedad", *TENURE_RANGE).alias("antiguedad"),
    )


def generate_assignments(
    spark: SparkSession, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate one valid assignment for each of ``n`` employees."""
    rng = UniformSampler(seed, col("id"))
    return _generate_ids(spark, n).select(
        _email(),
        rng.choice("proyecto", PROJECTS).alias("proyecto"),
        rng.integer("horas_trabajadas", *HOURS_RANGE).alias("horas_trabajadas"),
        rng.choice("rol", ROLES).alias("rol"),
    )


def generate_reviews(
    spark: SparkSession,
    n: int,
    seed: int = DEFAULT_SEED,
    as_of: date = DEFAULT_AS_OF_DATE,
) -> DataFrame:
    """Generate one review for each of ``n`` employees, dated shortly before ``as_of``.

    The rating and verdict are sampled independently.
    """
    rng = UniformSampler(seed, col("id"))
    feedback_parts = (
        rng.choice("veredicto", VERDICTS),
        rng.choice("accion", _ACTIONS),
        rng.choice("tema", _SUBJECTS),
    )
    review_date = date_sub(lit(as_of), rng.integer("dias", *REVIEW_AGE_IN_DAYS))
    return _generate_ids(spark, n).select(
        _email(),
        rng.choice("rendimiento", RATINGS).alias("rendimiento"),
        format_string("%s. %s %s.", *feedback_parts).alias("feedback_ultimo_mes"),
        review_date.cast("string").alias("fecha_ultima_evaluacion"),
    )


def dirty_employees(spark: SparkSession) -> DataFrame:
    schema = typed_schema(EMPLOYEE_COLUMNS)
    rows = [
        struct(
            *[
                lit(value).cast(field.dataType).alias(field.name)
                for value, field in zip(row, schema)
            ]
        )
        for row in DIRTY_EMPLOYEES
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*rows)))


def append_dirty_rows(employees: DataFrame) -> DataFrame:
    """Append the two dirty rows to any employee table, last in load order, to test cleansing.

    The conflicting duplicate reuses the first email in load order, or the smallest if there is no load order column.
    """
    has_seq = LOAD_ORDER in employees.columns
    first_email = (
        drop_blank_keys(employees, KEY)
        .agg(min_by(KEY, LOAD_ORDER if has_seq else KEY))
        .first()[0]
    )
    is_duplicate = col(KEY) == EMAIL_FORMAT % 1
    overrides = {
        KEY: when(is_duplicate, lit(first_email or EMAIL_FORMAT % 1)).otherwise(
            col(KEY)
        )
    }
    if has_seq:
        overrides[LOAD_ORDER] = when(is_duplicate, 1).otherwise(2) + (
            employees.agg(F.max(LOAD_ORDER)).first()[0] or 0
        )
    dirty_df = dirty_employees(employees.sparkSession).withColumns(overrides)
    dirty_df = dirty_df.select(
        *(
            col(name).cast(dtype)
            for name, dtype in employees.dtypes
            if name in dirty_df.columns
        )
    )
    return employees.unionByName(dirty_df, allowMissingColumns=True)


def write_sample_employees(
    spark: SparkSession, n: int, path: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Overwrite ``path`` with ``n`` employees as CSV, append the two dirty rows, and read the result back."""
    employees = rename_columns(generate_employees(spark, n, seed), CSV_HEADERS)
    write_csv(employees, path)
    write_csv(rename_columns(dirty_employees(spark), CSV_HEADERS), path, "append")
    return scan_csv(spark, path, employees.schema).toDF(*EMPLOYEE_COLUMNS)


def write_sample_uploads(
    spark: SparkSession, n: int, folder: str, seed: int = DEFAULT_SEED
) -> list[str]:
    """Write the three sources as uploads under ``folder`` (two as CSV, one as JSON arrays) and return their paths."""
    employees_path, assignments_path, reviews_path = paths = [
        f"{folder}/{name}" for name in (EMPLOYEES, ASSIGNMENTS, REVIEWS)
    ]
    write_sample_employees(spark, n, employees_path, seed)
    write_csv(generate_assignments(spark, n, seed), assignments_path)
    write_json_arrays(generate_reviews(spark, n, seed), reviews_path)
    return paths


def write_sample_sources(
    spark: SparkSession, n: int, folder: str, seed: int = DEFAULT_SEED
) -> None:
    """Write the uploads, and the reviews once more as the collection ``rrhh/evaluaciones``."""
    write_sample_uploads(spark, n, folder, seed)
    write_json(generate_reviews(spark, n, seed), f"{folder}/rrhh/{REVIEWS}")


def _generate_ids(spark: SparkSession, n: int) -> DataFrame:
    num_partitions = max(spark.sparkContext.defaultParallelism, n // _ROWS_PER_TASK)
    return spark.range(1, n + 1, numPartitions=num_partitions)


def _email() -> Column:
    return format_string(EMAIL_FORMAT, "id").alias(KEY)


def _count_employee_rows(spark: SparkSession, data_dir: str) -> int:
    return Tables(spark, data_dir).employees.count()


def synth_employees(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a synthetic employee CSV source with the real export's row count, then append the two dirty rows."""
    output = output or make_scratch_path(spark, "synthetic_employees")
    return write_sample_employees(
        spark, _count_employee_rows(spark, data_dir), output, seed
    )


def synth_assignments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write an assignment CSV source for the synthetic employees."""
    output = output or make_scratch_path(spark, "synthetic_assignments")
    assignments = generate_assignments(
        spark, _count_employee_rows(spark, data_dir), seed
    )
    write_csv(assignments, output)
    return scan_csv(spark, output, assignments.schema)


def synth_reviews(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    as_of: date = DEFAULT_AS_OF_DATE,
) -> DataFrame:
    """Write a review JSON source for the synthetic employees."""
    output = output or make_scratch_path(spark, "synthetic_reviews")
    reviews = generate_reviews(
        spark, _count_employee_rows(spark, data_dir), seed, as_of
    )
    write_json(reviews, output)
    return scan_json(spark, output, reviews.schema)


def employees_with_dirty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a conflicting duplicate and an incomplete, inactive record to the real export to test cleansing."""
    return append_dirty_rows(Tables(spark, data_dir).employees)


def generate_and_publish_mart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate upload files for the three sources, sized to match the real export, and publish a mart from them."""
    output = output or make_scratch_path(spark, "walkthrough")
    upload_paths = write_sample_uploads(
        spark, _count_employee_rows(spark, data_dir), f"{output}/uploads", seed
    )
    return publish_landing_folders(spark, upload_paths, output, database).read()
