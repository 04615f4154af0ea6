"""Schema validation."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


class MissingColumnsError(ValueError):
    """Raised before processing starts; ``missing`` maps each invalid input to its missing columns."""

    def __init__(self, missing: Mapping[str, list[str]]):
        self.missing = dict(missing)
        super().__init__(
            "; ".join(
                f"{name} lacks {', '.join(columns)}"
                for name, columns in missing.items()
            )
        )


def require_inputs(inputs: Mapping[str, tuple[DataFrame, Iterable[str]]]) -> None:
    """Validate several named inputs and report all missing columns in a single error."""
    missing = {}
    for name, (df, columns) in inputs.items():
        existing_cols = set(df.columns)
        if missing_cols := [
            column for column in columns if column not in existing_cols
        ]:
            missing[name] = missing_cols
    if missing:
        raise MissingColumnsError(missing)


def require_columns(
    df: DataFrame, columns: Iterable[str], name: str = "the input"
) -> DataFrame:
    require_inputs({name: (df, columns)})
    return df


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )
