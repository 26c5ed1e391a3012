"""Named tables for SQL."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def register_table(df: DataFrame, name: str, schema: str, path: str) -> None:
    """Store the declared columns of ``df`` at ``path`` as a new external table that SQL can call ``name``."""
    df.to(StructType.fromDDL(schema)).write.format("parquet").option(
        "path", path
    ).saveAsTable(name)
