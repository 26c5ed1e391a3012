"""JSON persistence for small fitted state and reports, using Spark I/O to support any cluster file system."""

import json
from typing import Any

from pyspark.sql import SparkSession

from fitloom.arrow import create_local_df


def write_state(spark: SparkSession, state: dict[str, Any], path: str) -> None:
    """Write a single JSON object to a new directory."""
    create_local_df(spark, [(json.dumps(state),)], "value string").write.text(path)


def read_state(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the state written by :func:`write_state`. Doubles round-trip exactly."""
    return json.loads(spark.read.text(path).first().value)
