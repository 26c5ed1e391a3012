import gzip
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.arrow import create_local_df
from fitloom.functions.images import image_struct
from fitloom.operators.images import denoising, distances, tiled
from fitloom.operators.images.resampling import change_spacing, rotate
from fitloom.operators.images.tiled import (
    VoxelMap,
    split_into_tiles,
    merge_tiles,
    resample_tiles,
)
from fitloom.plans import imaging
from fitloom.sources.image_files import encode_nifti, read_nifti_tiles
from tests.support import assert_rows, settings

SHAPES = [(9, 7, 5), (1, 1, 1), (4, 13, 2), (8, 8, 8)]
SPACINGS = [[0.98, 1.5, 3.27], [2.5, 2.5, 0.4], [0.1, 0.5, 2.0], [1.0, 1.0, 1.0]]


@pytest.fixture
def scans(spark):
    rows = [
        (
            i,
            is_mask,
            *shape,
            np.random.default_rng(i).integers(1, 999, np.prod(shape)) * 1.0,
            spacing,
        )
        for i, (shape, spacing) in enumerate(zip(SHAPES, SPACINGS))
        for is_mask in (False, True)
    ]
    schema = "id int, is_mask boolean, nx int, ny int, nz int, voxels array<double>, spacing array<double>"
    return create_local_df(spark, rows, schema).select(
        "id", "is_mask", "spacing", image_struct().alias("image")
    )


def test_tiled_resampling_matches_untiled(scans):
    keys, (scan_id, is_mask, spacing, image) = ["id", "is_mask"], map(
        F.col, scans.columns
    )
    rotation = (
        F.array(scan_id * 40.0 + 11, F.lit(-25.0), F.lit(70.0)),
        F.lit([True, False, False]),
        scan_id / 2 + 0.4,
    )
    transforms = [
        (change_spacing(image, spacing, is_mask), VoxelMap.spaced, spacing, F.lit(1.0)),
        (rotate(image, is_mask, *rotation), VoxelMap.turned, *rotation),
    ]
    for untiled, *transform_args in transforms:
        tiles = resample_tiles(
            split_into_tiles(scans, 3), keys, is_mask, *transform_args, side=6
        )
        assert_rows(merge_tiles(tiles, keys), scans.select(*keys, untiled).collect())


@pytest.mark.parametrize("zoom", [0.05, 1, 20])
def test_tile_side_bounds_output_tile_and_source_region(zoom):
    shape = [4096] * 3
    for mapping in (
        VoxelMap.spaced(shape, [zoom, 1, 3], 1),
        VoxelMap.turned(shape, [45, 30, 10], [0, 0, 0], zoom),
    ):
        tile_shape = mapping.tile_shape(tiled.TILE_SIDE)
        start, end = mapping.source_box(3 * tile_shape, tile_shape)
        assert (
            tile_shape.max() <= tiled.TILE_SIDE
            and (end - start).max() <= tiled.TILE_SIDE + 3
        )


@pytest.mark.parametrize("tile_side", [3, 6])
def test_scan_files_are_read_and_resampled_in_tiles(
    spark, scans, tmp_path, out, tile_side
):
    scan = scans.filter("id = 0").withColumn("spacing", F.lit([0.5, 1.5, 2.0]))
    image, spacing = F.col("image"), F.col("spacing")
    content = scan.select(encode_nifti(image, spacing)).first()[0]
    (tmp_path / "a_mask.nii.gz").write_bytes(content)
    (tmp_path / "a.nii").write_bytes(gzip.decompress(content))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        sizes = (
            read_nifti_tiles(spark, str(tmp_path), tile_side**3)
            .select(F.array_size("image.voxels"))
            .collect()
        )
        tiles = imaging.resample_scan_files(
            spark, str(tmp_path), out, tile_side=tile_side
        )
    assert max(sizes)[0] <= tile_side**3
    image_tiles = tiles.withColumns(
        {"is_mask": F.col("path").endswith(".gz"), "image": image_struct()}
    )
    expected = scan.select("is_mask", change_spacing(image, spacing, F.col("is_mask")))
    assert_rows(merge_tiles(image_tiles, ["is_mask"]), expected.collect())


@pytest.mark.parametrize("shape", [(1, 1, 1), (1, 9, 2), (7, 5, 11), (30, 2, 3)])
@pytest.mark.parametrize("density", [0, 0.03, 0.5, 1])
def test_distance_transform_matches_brute_force(monkeypatch, shape, density):
    monkeypatch.setattr(distances, "VOXELS_AT_ONCE", 50)
    rng = np.random.default_rng(0)
    mask = rng.random(shape) < density
    mask.flat[rng.integers(mask.size)] = True
    offsets = np.moveaxis(np.indices(shape), 0, -1)[..., None, :] - np.argwhere(mask)
    assert (
        distances.squared_distance_transform(mask)
        == (offsets**2).sum(axis=-1).min(axis=-1)
    ).all()


def test_distance_transform_scales_linearly_with_axis_length():
    def measure_cpu_time(shape):
        mask = np.random.default_rng(0).random(shape) < 0.01
        start_time = time.thread_time()
        distances.squared_distance_transform(mask)
        return time.thread_time() - start_time

    assert min(measure_cpu_time((1024, 16, 16)) for _ in range(3)) < 3 * min(
        measure_cpu_time((64, 64, 64)) for _ in range(3)
    )


def test_denoising_is_independent_of_strip_size(spark, monkeypatch):
    rows = [(9, 11, 1, np.random.default_rng(0).random(99))]
    image_df = create_local_df(
        spark, rows, "nx int, ny int, nz int, voxels array<double>"
    )

    def apply_filters():
        denoised = denoising.bilateral(image_struct(), 1.5, 0.2), denoising.kuwahara(
            image_struct(), 2
        )
        return image_df.select(*(image.voxels for image in denoised)).collect()

    expected = apply_filters()
    monkeypatch.setattr(denoising, "STRIP_VALUES", 1)
    assert_rows(apply_filters(), expected)
