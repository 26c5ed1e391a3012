"""Tiled representation of volumes that are too large for a single row.

Each tile is a row with the ``shape`` of the full volume and the tile's ``origin`` within it, both as ``[x, y, z]``,
and its voxels as an ``image``. The tiles of a volume cover it without overlap and may have any shape.

Resampling requires one shuffle. Each source tile sends each target tile only the region that the target samples from,
plus a one-voxel halo for interpolation. Target tiles are sized so that their source parts add up to about one tile at
most, so the tile size bounds task memory regardless of volume size and zoom.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.arrow import MAX_BATCH_BYTES, limit_batch_bytes, chunk_by_size
from fitloom.functions.images import image_shape
from fitloom.operators.images.resampling import sample, inverse_transform_matrix
from fitloom.operators.images.volumes import IMAGE_TYPE, to_image_array, iter_volumes
from fitloom.session import repartition_without_coalescing

TILE_SIDE = 64
# Memory overhead of a part, excluding its voxels, while it is buffered for a batch.
PART_BYTES = 512
# Bounding boxes are widened by this tolerance before conversion to voxel indices, to absorb rounding error.
_EPSILON = 1e-6
_CORNERS = np.array(list(product((0, 1), repeat=3))).T


@dataclass(frozen=True)
class VoxelMap:
    """Mapping from target voxel indices to source positions: ``(matrix @ (index - centre) + centre) / ratios``.

    Positions outside the source yield 0. With ``repeats_edge``, the last voxel of each axis extends by half a voxel.
    """

    shape: np.ndarray
    matrix: np.ndarray
    centre: np.ndarray
    ratios: np.ndarray
    repeats_edge: bool = False

    @classmethod
    def spaced(
        cls, shape: Sequence[int], spacing: Sequence[float], new_spacing: float
    ) -> "VoxelMap":
        """Build a mapping that resamples to isotropic voxels, matching ``change_spacing``."""
        ratios = np.divide(spacing, new_spacing)
        return cls(
            np.ceil(shape * ratios).astype(int),
            np.eye(3),
            np.zeros(3),
            ratios,
            repeats_edge=True,
        )

    @classmethod
    def turned(
        cls,
        shape: Sequence[int],
        degrees: Sequence[float],
        flips: Sequence[bool],
        zoom: float,
    ) -> "VoxelMap":
        """Build a mapping that flips, rotates and zooms about the centre, matching ``rotate``."""
        return cls(
            np.array(shape),
            inverse_transform_matrix(degrees, flips, zoom),
            np.subtract(shape, 1) / 2,
            np.ones(3),
        )

    def positions(self, indices: np.ndarray) -> np.ndarray:
        """Map target indices to source positions, with one column vector per voxel."""
        return (
            self.matrix @ (indices - self.centre[:, None]) + self.centre[:, None]
        ) / self.ratios[:, None]

    def source_box(
        self, start: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounding box (start, end) of the source voxels needed to interpolate a target box."""
        corners = self.positions(start[:, None] + _CORNERS * (size[:, None] - 1))
        return (
            _floor_to_int(corners.min(axis=1) - _EPSILON),
            _floor_to_int(corners.max(axis=1) + _EPSILON) + 2,
        )

    def target_box(
        self, start: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a bounding box (start, end) of all target voxels that a source box contributes to."""
        corners = (start[:, None] - 1 + _CORNERS * (size[:, None] + 1)) * self.ratios[
            :, None
        ]
        indices = (
            np.linalg.solve(self.matrix, corners - self.centre[:, None])
            + self.centre[:, None]
        )
        return _floor_to_int(indices.min(axis=1)).clip(0), (
            _floor_to_int(indices.max(axis=1) + _EPSILON) + 1
        ).clip(max=self.shape)

    def tile_shape(self, side: int) -> np.ndarray:
        """Return a target tile shape whose source box spans at most about ``side`` voxels per axis."""
        scales = np.abs(self.matrix) / self.ratios[:, None]
        return _floor_to_int(
            side
            / ((scales > 0) * scales.sum(axis=1, keepdims=True)).max(axis=0).clip(1)
        ).clip(1)


def split_into_tiles(images: DataFrame, side: int = TILE_SIDE) -> DataFrame:
    """Explode each row's ``image``, which must be valid, into one row per tile. Other columns are repeated."""

    def split_volume(_: dict, volume: np.ndarray) -> Iterator[tuple]:
        for origin in _iter_tile_origins(
            np.zeros(3, int), volume.shape[::-1], [side] * 3
        ):
            yield origin, origin, volume[_box_slices(origin, origin + side)]

    return _explode_parts(
        images.withColumn("shape", image_shape(F.col("image"))), split_volume
    ).drop("target")


def merge_tiles(tiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reassemble each volume into one row of ``keys`` and ``image``. The volume must fit in a single row."""

    def assemble_volume(group: pa.Table) -> dict:
        return {
            "image": to_image_array(
                [
                    _assemble_parts(
                        group, np.zeros(3, int), np.array(group["shape"][0].as_py())
                    )
                ]
            )
        }

    return _merge_groups(
        tiles,
        keys,
        assemble_volume,
        tiles.select(*keys, F.lit(None).cast(IMAGE_TYPE).alias("image")).schema,
    )


def resample_tiles(
    tiles: DataFrame,
    keys: Sequence[str],
    is_mask: Column,
    voxel_map: Callable[..., VoxelMap],
    *args: Column,
    side: int = TILE_SIDE,
) -> DataFrame:
    """Resample each tiled volume using ``voxel_map(shape, *args)``, returning ``keys`` and the new tiles.

    Interpolation is linear, or nearest-neighbour for masks. ``args`` may differ between volumes, but must be the
    same for all tiles of a volume.
    """

    def plan_resampling(row: dict) -> tuple[VoxelMap, np.ndarray]:
        mapping = voxel_map(row["shape"], *row["settings"].values())
        return mapping, mapping.tile_shape(side)

    def split_by_target(row: dict, volume: np.ndarray) -> Iterator[tuple]:
        (mapping, step), origin, size = (
            plan_resampling(row),
            np.array(row["origin"]),
            np.array(volume.shape[::-1]),
        )
        if not origin.any():
            # The first tile emits an empty part per target, so that even targets entirely outside the source exist.
            yield from (
                (target, origin, np.zeros((0, 0, 0)))
                for target in _iter_tile_origins(origin, mapping.shape, step)
            )
        for target in _iter_tile_origins(*mapping.target_box(origin, size), step):
            start, end = (
                np.clip(bound - origin, 0, size)
                for bound in mapping.source_box(target, step)
            )
            if (start < end).all():
                yield target, origin + start, volume[_box_slices(start, end)]

    def resample_tile(parts: pa.Table) -> dict:
        (row,) = parts.drop_columns("image")[:1].to_pylist()
        (mapping, step), target, source_shape = (
            plan_resampling(row),
            np.array(row["target"]),
            np.array(row["shape"])[:, None],
        )
        size, (start, end) = np.minimum(
            step, mapping.shape - target
        ), mapping.source_box(target, step)
        positions = mapping.positions(
            np.indices(size[::-1]).reshape(3, -1)[::-1] + target[:, None]
        )
        is_outside = mapping.repeats_edge & (positions >= source_shape - 0.5).any(
            axis=0
        )
        positions = (
            np.minimum(positions, source_shape - 1)
            if mapping.repeats_edge
            else positions
        )
        local_positions = (
            np.floor(positions + 0.5) if row["nearest"] else positions
        ) - start[:, None]
        values = np.where(
            is_outside,
            0.0,
            sample(_assemble_parts(parts, start, end), local_positions, row["nearest"]),
        )
        return {
            "shape": [mapping.shape],
            "origin": [target],
            "image": to_image_array([values.reshape(size[::-1])]),
        }

    settings = F.struct(
        *(value.alias(f"argument{i}") for i, value in enumerate(args))
    ).alias("settings")
    parts = _explode_parts(
        tiles.select(
            *keys, "shape", "origin", "image", is_mask.alias("nearest"), settings
        ),
        split_by_target,
    )
    return _merge_groups(
        parts,
        [*keys, "target"],
        resample_tile,
        parts.select(*keys, "shape", "origin", "image").schema,
    )


def _explode_parts(
    rows: DataFrame, split_fn: Callable[[dict, np.ndarray], Iterable[tuple]]
) -> DataFrame:
    """Explode each row into one row per ``(target, origin, image)`` returned by ``split_fn(row, volume)``."""
    limit_batch_bytes(rows.sparkSession)
    base_schema = rows.drop("origin", "image").schema.toNullable()
    part_schema = StructType.fromDDL(
        f"target array<int>, origin array<int>, image {IMAGE_TYPE}"
    )
    arrow_schema = to_arrow_schema(
        schema := StructType(base_schema.fields + part_schema.fields)
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = enumerate(
                zip(
                    batch.drop_columns("image").to_pylist(),
                    iter_volumes(batch["image"]),
                )
            )
            parts = (
                (row_index, *part)
                for row_index, source in sources
                for part in split_fn(*source)
            )
            for chunk in chunk_by_size(
                parts, lambda part: PART_BYTES + part[-1].nbytes, MAX_BATCH_BYTES
            ):
                row_indices, targets, origins, volumes = map(list, zip(*chunk))
                columns = [
                    *batch.select(base_schema.names).take(row_indices).columns,
                    targets,
                    origins,
                    to_image_array(volumes),
                ]
                yield pa.record_batch(columns, schema=arrow_schema)

    return rows.mapInArrow(split_batches, schema)


def _merge_groups(
    rows: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[pa.Table], dict],
    schema: StructType,
) -> DataFrame:
    """Reduce each group to one row containing its keys and the columns returned by ``merge_fn``."""
    arrow_schema = to_arrow_schema(schema.toNullable())

    def merge_group(group: pa.Table) -> pa.Table:
        return pa.table(
            {key: group[key][:1] for key in keys} | merge_fn(group), schema=arrow_schema
        )

    return (
        repartition_without_coalescing(rows, *keys)
        .groupBy(*keys)
        .applyInArrow(merge_group, schema.toNullable())
    )


def _assemble_parts(parts: pa.Table, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    assembled = np.zeros((end - start)[::-1])
    for origin, volume in zip(
        parts["origin"].to_pylist(), iter_volumes(parts["image"].combine_chunks())
    ):
        assembled[_box_slices(origin - start, origin - start + volume.shape[::-1])] = (
            volume
        )
    return assembled


def _iter_tile_origins(
    start: np.ndarray, end: Sequence[int], step: Sequence[int]
) -> Iterator[np.ndarray]:
    """Iterate over the origins of the tiles in a regular grid that intersect a box."""
    return map(np.array, product(*map(range, start - start % step, end, step)))


def _box_slices(start: np.ndarray, end: np.ndarray) -> tuple[slice, ...]:
    return tuple(map(slice, start[::-1], end[::-1]))


def _floor_to_int(values: np.ndarray) -> np.ndarray:
    return np.floor(values).astype(int)
