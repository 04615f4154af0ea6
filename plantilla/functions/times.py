"""Helpers for timezone-naive timestamps. Nothing here depends on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit

from plantilla.functions import ColumnOrName, as_column


def moment(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; ``lit`` alone would apply the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    return (as_column(timestamp) - moment(datetime(1970, 1, 1))).cast("long")
