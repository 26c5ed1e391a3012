"""Save and load fitted objects in the directory layout that ``pyspark.ml`` uses for pipeline stages.

An object is saved as its constructor arguments. Plain values are stored as JSON in ``metadata``. DataFrames and NumPy
arrays are stored alongside it as Parquet, so the executors write and read learned tables of any size. Functions are
saved by name if they are importable, and pickled otherwise.

A table that lost a file while being copied to another cluster would still be readable, silently leaving the model
incomplete. The metadata therefore records each table's row count, which is checked against the Parquet footers on load.

Loading can execute arbitrary code, so only load from directories you trust.
"""

import base64
import pickle
import pkgutil
from collections.abc import Iterator
from dataclasses import fields, is_dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.param import Params
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from fitloom.parcels import Message, opened, pack, arrow_rdd_to_df
from fitloom.session import run_concurrently
from fitloom.sources.state import read_state, write_state
from fitloom.storage import store

# A local DataFrame uses hundreds of bytes of driver memory per row, so larger arrays are converted on the executors.
VALUES_PER_CHUNK = 2**16


class Saveable(MLWritable, MLReadable):
    """Mixin that adds ``save(path)`` and ``load(path)``. A loaded instance reads its tables lazily from that path."""

    def arguments(self) -> dict[str, Any]:
        """Return the keyword arguments needed to reconstruct this object. Defaults to its dataclass fields."""
        return _fields(self)

    def write(self) -> MLWriter:
        """Return a writer that fails if the path already exists."""
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return a reader that fails if the saved object is not an instance of this class."""
        return _Reader(cls)


class _Writer(MLWriter):
    def __init__(self, instance: Saveable):
        super().__init__()
        self._saved, self._tables = instance, []

    def overwrite(self) -> MLWriter:
        """Not supported, because MLlib would first delete a directory that loaded instances may still read from."""
        raise NotImplementedError(
            "Loaded copies read their tables from their folder, so save to a new one."
        )

    def saveImpl(self, path: str) -> None:
        """Write the tables first and the metadata last, so that an interrupted save cannot be loaded."""
        self._tables, instance_type = [], type(self._saved)
        metadata = {
            "class": f"{instance_type.__module__}.{instance_type.__qualname__}",
            "uid": getattr(self._saved, "uid", None),
            "value": self._encode(self._saved),
        }
        writes = (
            partial(_write_table, table, f"{path}/data/{index}")
            for index, table in enumerate(self._tables)
        )
        metadata["table_rows"] = list(run_concurrently(self.sparkSession, *writes))
        write_state(self.sparkSession, metadata, f"{path}/metadata")

    def _encode(self, value: Any) -> Any:
        match value:
            case np.generic():
                return self._encode(value.item())
            case None | bool() | int() | float() | str():
                return value
            case list():
                return list(map(self._encode, value))
            case tuple() if type(value) is tuple:
                return {"tuple": self._encode(list(value))}
            case dict():
                return {"items": self._encode(list(map(list, value.items())))}
            case DataType():
                return {"type": StructField("", value).jsonValue()}
            case DataFrame():
                self._tables.append(value)
                return {
                    "table": len(self._tables) - 1,
                    "schema": value.schema.jsonValue(),
                }
            case np.ndarray() if value.dtype.kind in "bif":
                return {
                    "array": self._encode(
                        _array_to_df(self.sparkSession, value.ravel())
                    ),
                    "shape": value.shape,
                }
            case Saveable():
                return self._encode_object(value, value.arguments())
        if is_dataclass(type(value)):
            return self._encode_object(value, _fields(value))
        return (
            {"name": name}
            if (name := _get_import_name(value))
            else {"pickle": _pickle_to_base64(value)}
        )

    def _encode_object(self, value: Any, arguments: dict[str, Any]) -> dict:
        encoded = {name: self._encode(argument) for name, argument in arguments.items()}
        return {"object": self._encode(type(value)), "arguments": encoded}


class _Reader(MLReader):
    def __init__(self, expected_type: type):
        super().__init__()
        self._expected = expected_type
        self._table_rows = []

    def load(self, path: str) -> Any:
        """Load the saved object, restoring a stage's UID so that param maps built for the original still apply."""
        metadata = read_state(self.sparkSession, f"{path}/metadata")
        self._table_rows = metadata.get("table_rows", [])
        if not isinstance(
            loaded := self._decode(metadata.get("value"), path), self._expected
        ):
            raise TypeError(
                f"{path} holds a {metadata['class']}, not a {self._expected.__name__}."
            )
        return (
            loaded._resetUid(metadata["uid"]) if isinstance(loaded, Params) else loaded
        )

    def _decode(self, encoded: Any, path: str) -> Any:
        decode = partial(self._decode, path=path)
        match encoded:
            case list():
                return list(map(decode, encoded))
            case {"tuple": elements}:
                return tuple(decode(elements))
            case {"items": items}:
                return dict(decode(items))
            case {"type": field}:
                return StructField.fromJson(field).dataType
            case {"table": index, "schema": schema}:
                return self._read_table(path, index, StructType.fromJson(schema))
            case {"array": encoded_table, "shape": shape}:
                return _df_to_array(decode(encoded_table), shape)
            case {"object": encoded_class, "arguments": arguments}:
                return decode(encoded_class)(
                    **{name: decode(argument) for name, argument in arguments.items()}
                )
            case {"name": name}:
                return pkgutil.resolve_name(name)
            case {"pickle": payload}:
                return pickle.loads(base64.b64decode(payload))
        return encoded

    def _read_table(self, path: str, index: int, schema: StructType) -> DataFrame:
        table = self.sparkSession.read.schema(schema).parquet(f"{path}/data/{index}")
        if self._table_rows and (n_rows := table.count()) != self._table_rows[index]:
            raise ValueError(
                f"{path}/data/{index} has {n_rows} rows, but {self._table_rows[index]} were saved."
            )
        return table


def _array_to_df(spark: SparkSession, values: np.ndarray) -> DataFrame:
    """Convert a 1-D array to a DataFrame with ``position`` and ``value`` columns."""

    def chunk_to_table(chunk: tuple[int, np.ndarray]) -> pa.Table:
        start, chunk_values = chunk
        return pa.table(
            {"position": start + np.arange(len(chunk_values)), "value": chunk_values}
        )

    if len(values) <= VALUES_PER_CHUNK:
        return spark.createDataFrame(chunk_to_table((0, values)))
    chunks = [
        (start, values[start : start + VALUES_PER_CHUNK])
        for start in range(0, len(values), VALUES_PER_CHUNK)
    ]
    value_type = from_arrow_type(pa.from_numpy_dtype(values.dtype)).simpleString()
    tables = spark.sparkContext.parallelize(chunks, len(chunks)).map(chunk_to_table)
    return arrow_rdd_to_df(spark, tables, f"position bigint, value {value_type}")


def _df_to_array(df: DataFrame, shape: list[int]) -> np.ndarray:
    """Rebuild an array from the output of :func:`_array_to_df`. Large arrays are collected one partition at a time."""

    def to_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[Message]:
        return ((0, 0, batch) for batch in batches)

    array = np.empty(
        shape, to_arrow_type(df.schema["value"].dataType).to_pandas_dtype()
    )
    if array.size <= VALUES_PER_CHUNK:
        return df.toArrow().sort_by("position")["value"].to_numpy().reshape(shape)
    n_filled = 0
    for batch in (
        opened(message.content) for message in pack(df, to_messages).toLocalIterator()
    ):
        array.put(
            batch["position"].to_numpy(), batch["value"].to_numpy(zero_copy_only=False)
        )
        n_filled += len(batch)
    if n_filled != array.size:
        raise ValueError(
            f"An array has {n_filled} values, but {array.size} were saved."
        )
    return array


def _write_table(table: DataFrame, path: str) -> int:
    return store(table, path).count()


def _fields(value: Any) -> dict[str, Any]:
    return {field.name: getattr(value, field.name) for field in fields(value)}


def _get_import_name(value: Any) -> str | None:
    """Return the ``module:qualname`` of a function or class, or None if another process could not import it."""
    try:
        name = f"{value.__module__}:{value.__qualname__}"
        return (
            name
            if value.__module__ != "__main__" and pkgutil.resolve_name(name) == value
            else None
        )
    except (AttributeError, ImportError, ValueError):
        return None


def _pickle_to_base64(value: Any) -> str:
    try:
        return base64.b64encode(cloudpickle.dumps(value)).decode()
    except Exception as error:
        error.add_note(
            f"Cannot save {value!r}. Build columns inside a function, and pass it tables as arguments."
        )
        raise
