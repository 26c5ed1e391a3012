import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.functions.images import image_struct
from fitloom.functions.quads import to_points
from fitloom.operators.images.annotations import rasterize_polygons
from fitloom.operators.images.outlines import trace_quads
from fitloom.operators.images.preparation import ChannelStatistics
from fitloom.operators.images.resampling import (
    reindex,
    rotate,
    correct_perspective,
    warp,
)
from fitloom.operators.images.segmentation import group_voxels, mask_losses
from tests.support import assert_rows

CUBE = np.arange(64.0).reshape(4, 4, 4)


def make_image_df(spark, volume):
    df = spark.createDataFrame(
        [(*volume.shape[::-1], volume.ravel().tolist())],
        "nx int, ny int, nz int, voxels array<float>",
    )
    return df.select(image_struct().alias("image"))


def transform_volume(spark, volume, transform):
    image = make_image_df(spark, volume).select(transform(F.col("image"))).first()[0]
    return np.reshape(image.voxels, (image.nz, image.ny, image.nx))


@pytest.mark.parametrize(
    ("degrees", "plane"),
    [
        ([90.0, 0.0, 0.0], (1, 0)),
        ([0.0, 90.0, 0.0], (0, 2)),
        ([0.0, 0.0, 90.0], (2, 1)),
    ],
)
def test_rotates_90_degrees_after_flip(spark, degrees, plane):
    rotated = transform_volume(
        spark,
        CUBE,
        lambda image: rotate(
            image, F.lit(False), F.lit(degrees), F.lit([True, False, False])
        ),
    )
    assert rotated == pytest.approx(np.rot90(CUBE[..., ::-1], axes=plane), abs=1e-9)


def test_shift_and_zoom(spark):
    shifted = transform_volume(
        spark, CUBE, lambda image: warp(image, F.lit(False), (4, 4), shift=(0.25, 0.0))
    )
    assert shifted == pytest.approx(np.pad(CUBE[..., :3], ((0, 0), (0, 0), (1, 0))))
    assert (
        transform_volume(
            spark, CUBE, lambda image: warp(image, F.lit(True), (2, 2), zoom=2.0)
        )
        == CUBE[:, 1:3, 1:3]
    ).all()


def test_image_transforms_can_be_chained(spark):
    def apply_transforms(image):
        return reindex(
            warp(reindex(image, flips=(True, False, False)), F.lit(False), (4, 4)),
            axes=(2, 1, 0),
        )

    assert transform_volume(spark, CUBE, apply_transforms) == pytest.approx(
        CUBE[..., ::-1].T
    )


def test_perspective_correction_maps_corners_and_diagonal_intersection(spark):
    coordinates = np.indices((20, 20), float)[::-1]
    crop = transform_volume(
        spark,
        coordinates,
        lambda image: correct_perspective(
            image, F.lit([6, 2, 12, 2, 15, 11, 3, 11]), F.lit(3), F.lit(3)
        ),
    )
    assert crop[:, [0, 0, 2, 2, 1], [0, 2, 2, 0, 1]].T == pytest.approx(
        np.array([[6, 2], [12, 2], [15, 11], [3, 11], [9, 5]])
    )


def test_trace_quads_recovers_corners_of_rasterized_polygons(spark):
    boxes = {
        "slanted": [[20, 40], [110, 10], [118, 38], [25, 75]],
        "keystone": [[40, 10], [80, 12], [100, 50], [22, 52]],
    }
    rows = [
        (name, box, 200, 200)
        for name, box in (boxes | {"line": [[0, 0], [9, 0], [9, 2], [0, 2]]}).items()
    ]
    polygons_df = spark.createDataFrame(
        rows, "name string, box array<array<int>>, width int, height int"
    )
    masks_df = rasterize_polygons(
        polygons_df, ["name"], to_points("box"), "width", "height"
    )
    quads = {row.name: row for row in trace_quads(masks_df, ["name"]).collect()}
    for name, box in boxes.items():
        assert (
            quads[name].traced
            and np.abs(np.ravel(box) - quads[name].corners).max() <= 2
        )
    assert not quads["line"].traced and quads["line"].corners == [
        1,
        1,
        8,
        1,
        8,
        1,
        1,
        1,
    ]


def test_normalization_is_reversible(spark):
    photo = np.stack([CUBE[0], CUBE[3], np.full((4, 4), 9.0)])
    statistics = ChannelStatistics.fit(make_image_df(spark, photo), F.col("image"))

    def normalize(image):
        return image.withField("voxels", statistics.normalize(image))

    assert transform_volume(spark, photo, normalize).std(axis=(1, 2)) == pytest.approx(
        [1, 1, 0]
    )
    restored = transform_volume(
        spark,
        photo,
        lambda image: image.withField("voxels", statistics.restore(normalize(image))),
    )
    assert restored == pytest.approx(photo)


def test_losses_from_logits_match_losses_from_probabilities(spark):
    def compute_losses(values, from_logits):
        pairs_df = spark.createDataFrame(
            [((values,), ([1.0, 0.0],))],
            "prediction struct<voxels array<double>>, truth struct<voxels array<double>>",
        )
        return group_voxels(pairs_df, []).agg(*mask_losses(from_logits)).collect()

    assert_rows(
        compute_losses([0.0, float(np.log(3))], True),
        compute_losses([0.5, 0.75], False),
    )
