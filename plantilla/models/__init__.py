"""Machine learning jobs. Training is distributed, and models that grow with the data are kept as DataFrames."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from plantilla.schemas import LOAD_ORDER


class NotConvergedError(RuntimeError):
    """Raised when training reaches the iteration limit without converging."""


def is_held_out() -> Column:
    """Flag every fifth load order as holdout data, so that a job's output shows how well the model generalizes."""
    return col(LOAD_ORDER) % 5 == 0
