"""Vectorized text batches: flat NumPy arrays of bytes, words and lines that avoid per-word Python loops."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Derived arrays use about 30 times the memory of the raw text, so texts are processed in slices of this size.
SLICE_BYTES = 2**20
# A batch sent to Python has about five off-heap copies, which dominate memory usage at Spark's default of 64 MB.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "6m"
NEWLINE, SPACE, TAB, CARRIAGE_RETURN = b"\n \t\r"
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST_MULTIPLIER, _SECOND_MULTIPLIER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges in text order. Text ``i`` has the ranges from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive)."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Texts(NamedTuple):
    """A UTF-8 buffer of newline-terminated texts. Text ``i`` starts at ``offsets[i]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Build the buffer from a string array, treating nulls as empty strings."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        return cls(*string_buffers(terminated))

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return (
            (self.data > SPACE)
            | (self.data < TAB)
            | ((self.data > CARRIAGE_RETURN) & (self.data < SPACE))
        )

    def words(self) -> Spans:
        """Return the spans of the words, delimited by ASCII whitespace."""
        edges = np.flatnonzero(np.diff(self.in_word(), prepend=False))
        return self.spans(edges[::2].copy(), edges[1::2].copy())

    def lines(self) -> Spans:
        """Return the spans of the lines, excluding newlines. Every text has at least one line."""
        ends = np.flatnonzero(self.data == NEWLINE)
        return self.spans(np.append(0, ends + 1)[:-1], ends)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Group sorted byte ranges by the text that contains them."""
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span, eight bytes at a time."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = spans.ends - spans.starts
        hashes = splitmix64(
            (blocks[spans.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN
        )
        long_spans = np.flatnonzero(lengths > 8)
        bounds = sizes_to_bounds((lengths[long_spans] - 1) // 8)
        span_idx = long_spans[group_ids(bounds)]
        block_offsets = 8 * (positions_in_group(bounds) + 1)
        tail_blocks = (
            blocks[spans.starts[span_idx] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - block_offsets, 8)]
        )
        hashes[long_spans] += group_sums(
            splitmix64(splitmix64(tail_blocks) + block_offsets.astype(np.uint64)),
            bounds,
        )
        return hashes


def string_buffers(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer of a string array and the offsets of the strings within it."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Return the distinct words, the dictionary index of each word occurrence, and the word offsets of the texts."""
    token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = (tokens if is_word.all() else tokens.filter(is_word)).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_bounds(is_word)[token_lists.offsets.to_numpy()],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_group(bounds: np.ndarray) -> np.ndarray:
    """Return the position of each element within its group."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values in each group. Empty groups sum to 0."""
    sums = np.zeros(
        (len(bounds) - 1, *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=sums.dtype)
    return sums


def run_bounds(*sorted_keys: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs in which all keys are constant."""
    is_boundary = np.zeros(len(sorted_keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in sorted_keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def is_duplicate(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that equal an earlier value."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per group."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array with the bytes of each group as one value."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices that exceed ``slice_bytes`` by at most the size of their last text."""
    starts = sizes_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    bounds = run_bounds(starts // slice_bytes).tolist()
    yield from map(slice, bounds, bounds[1:])
    # Workers are reused, so Arrow's allocator would otherwise retain the peak memory of any previous task.
    pa.default_memory_pool().release_unused()


def limit_text_batch_size(spark: SparkSession) -> None:
    """Limit the size of the Arrow batches sent to Python, unless the session already configures it."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns the output columns, to each slice of a DataFrame with a ``text`` column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"], slice_bytes):
                yield pa.record_batch(list(func(batch[rows])), schema=arrow_schema)

    limit_text_batch_size(docs.sparkSession)
    return docs.mapInArrow(map_batches, schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of texts. ``func`` must return one value per text."""

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[rows]) for rows in iter_text_slices(texts)])

    limit_text_batch_size(SparkSession.active())
    return text_udf
