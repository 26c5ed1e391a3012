"""Conversion between image columns and NumPy arrays of shape (nz, ny, nx).

Spark interprets array lambdas, costing about a microsecond per voxel per pass, so multi-pass operations use NumPy.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fitloom.arrow import MAX_BATCH_BYTES, limit_batch_bytes, chunk_by_size
from fitloom.functions.images import AXES

IMAGE_TYPE = "struct<nx int, ny int, nz int, voxels array<double>>"


def iter_volumes(images: pa.StructArray) -> Iterator[np.ndarray]:
    """Yield each image in an Arrow batch as a NumPy array. All images must be valid."""
    voxels = images.field("voxels")
    values = voxels.values.to_numpy(zero_copy_only=False)
    offsets = voxels.offsets.to_numpy()
    shapes = zip(*(images.field(axis).to_pylist() for axis in reversed(AXES)))
    for start, end, shape in zip(offsets, offsets[1:], shapes):
        yield values[start:end].reshape(shape).astype(float)


def to_image_array(volumes: Sequence[np.ndarray]) -> pa.StructArray:
    """Convert NumPy volumes to an Arrow array of images. This is the inverse of :func:`iter_volumes`."""
    offsets = np.cumsum([0, *(volume.size for volume in volumes)], dtype=np.int32)
    voxels = pa.ListArray.from_arrays(
        offsets, np.concatenate([[], *(volume.ravel() for volume in volumes)])
    )
    sizes = (
        np.array([volume.shape[::-1] for volume in volumes], np.int32).reshape(-1, 3).T
    )
    return pa.StructArray.from_arrays([*sizes, voxels], [*AXES, "voxels"])


def transform_image_batch(
    transform: Callable[..., np.ndarray], images: pa.Array, row_args: pa.Array
) -> Iterator[pa.StructArray]:
    """Apply ``transform`` to a batch of images, yielding size-bounded chunks even if the volumes grow."""
    not_null_mask = images.is_valid().to_numpy(zero_copy_only=False)
    volumes = iter_volumes(images.drop_null())
    rows = zip(not_null_mask, row_args.to_pylist())
    results = (
        transform(next(volumes), *row.values()) if has_image else None
        for has_image, row in rows
    )
    for chunk in chunk_by_size(
        results, lambda volume: 0 if volume is None else volume.nbytes, MAX_BATCH_BYTES
    ):
        has_result = np.array([volume is not None for volume in chunk])
        output = to_image_array([volume for volume in chunk if volume is not None])
        yield (
            output
            if has_result.all()
            else output.take(pa.array(has_result.cumsum() - 1, mask=~has_result))
        )


def map_volumes(
    transform: Callable[..., np.ndarray], image: Column, *args: Column
) -> Column:
    """Apply ``transform(volume, *args)`` to each row's image, which must be valid or null. Nulls are preserved."""
    limit_batch_bytes(SparkSession.active())

    @F.arrow_udf(IMAGE_TYPE)
    def transform_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for images, row_args in batches:
            yield from transform_image_batch(transform, images, row_args)

    # Marking the UDF nondeterministic stops Spark from inlining the call and its arguments into every use of the result.
    args_struct = F.struct(
        *(value.alias(f"argument{i}") for i, value in enumerate(args))
    )
    return transform_udf.asNondeterministic()(image, args_struct)
