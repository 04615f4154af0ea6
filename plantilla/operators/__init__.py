"""Domain-agnostic ``DataFrame -> DataFrame`` transformations that take column names as arguments."""
