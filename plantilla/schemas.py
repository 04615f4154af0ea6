"""Column names, types and labels for the workforce data. Downstream queries depend on the Spanish names."""

from pyspark.sql.types import DataType, IntegerType, StringType, StructField, StructType

KEY = "email"
LOAD_ORDER = "seq"

EMPLOYEE_COLUMNS = ("nombre", "email", "departamento", "puesto", "sueldo", "antiguedad")
ASSIGNMENT_COLUMNS = ("email", "proyecto", "horas_trabajadas", "rol")
REVIEW_COLUMNS = (
    "email",
    "rendimiento",
    "feedback_ultimo_mes",
    "fecha_ultima_evaluacion",
)
CHANGE_COLUMNS = (
    "cambio_id",
    "operacion",
    "vigente_desde",
    "recibido",
    *EMPLOYEE_COLUMNS,
)
LANDED_FILE_COLUMNS = ("archivo_id", "ruta", "recibido", "contenido")
INTEGER_COLUMNS = ("sueldo", "antiguedad", "horas_trabajadas")
TRACKED_COLUMNS = ("departamento", "puesto", "sueldo")

MART_COLUMNS = (
    *EMPLOYEE_COLUMNS,
    "proyecto",
    "horas_trabajadas",
    "rol",
    "rendimiento",
    "feedback_ultimo_mes",
    "fecha_ultima_evaluacion",
    "nivel_rendimiento",
    "categoria_sueldo",
)
MART_PARTITION = "departamento"

# Maps column names to the employee export's CSV headers, where they differ.
CSV_HEADERS = {"antiguedad": "antigüedad"}

# The four ratings and the verdicts that prefix the feedback text, both ordered from worst to best.
RATINGS = ("Bajo", "Medio", "Alto", "Muy Alto")
VERDICTS = (
    "Necesita mejorar",
    "Cumple expectativas",
    "Supera expectativas",
    "Excelente",
)
LOW_RATING = RATINGS[0]
HIGH_RATINGS = RATINGS[2:]
TOP_RATING = RATINGS[-1]

# Change feed operation types: insert, update and delete.
JOINS, EDITS, LEAVES = "alta", "cambio", "baja"


def text_schema(columns: tuple[str, ...]) -> StructType:
    """Build a schema for raw files, with every column as a nullable string."""
    return StructType([StructField(name, StringType()) for name in columns])


def typed_schema(columns: tuple[str, ...], **leading_fields: DataType) -> StructType:
    """Build a schema with ``leading_fields`` followed by ``columns``.

    Within ``columns``, salary, tenure and hours are integers and the rest are strings.
    """
    column_types = {
        name: IntegerType() if name in INTEGER_COLUMNS else StringType()
        for name in columns
    }
    return StructType(
        [
            StructField(name, dtype)
            for name, dtype in {**leading_fields, **column_types}.items()
        ]
    )
