"""Preprocessing and augmentation pipeline that builds training samples for a segmentation network."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.draws import Draws
from fitloom.models.stages import LearnedStep, Step
from fitloom.operators.images.preparation import ChannelStatistics
from fitloom.operators.images.resampling import transform_planes, resize_and_crop
from fitloom.plans.imaging.photos import load_masked_photos
from fitloom.storage import materialize

# Default parameters for cases that are not selected for a random affine transform.
IDENTITY_TRANSFORM = {"angle": 0.0, "zoom": 1.0, "shift_x": 0.0, "shift_y": 0.0}
CROP_ORIGIN_COLUMNS = ("crop_x", "crop_y")
# The image columns that the pipeline transforms, and whether each is a mask.
IS_MASK_BY_COLUMN = {"pixels": False, "mask_pixels": True}


@dataclass(frozen=True)
class Standardizer:
    """Standardises ``pixels`` using statistics of the unaugmented training photos; yields null if there were none."""

    statistics: ChannelStatistics

    @classmethod
    def fit(cls, train: DataFrame) -> "Standardizer":
        """Compute channel statistics from the ``photo`` column."""
        return cls(ChannelStatistics.fit(train, F.col("photo")))

    def transform(self, cases: DataFrame) -> DataFrame:
        """Replace the image in ``pixels`` with its standardised voxels."""
        standardized = (
            self.statistics.normalize(F.col("pixels"))
            if self.statistics.means
            else F.lit(None)
        )
        return cases.withColumn("pixels", standardized.cast("array<double>"))


def photo_training_samples(
    spark: SparkSession,
    data_dir: str,
    move_chance: float = 0.5,
    max_angle: float = 90.0,
    zoom_range: tuple[float, ...] = (0.5, 1.5),
    max_shift: float = 0.25,
    crop_chance: float = 0.9,
    uncropped_size: tuple[int, ...] = (48, 36),
    size: tuple[int, ...] = (32, 32),
    seed: int = 0,
) -> DataFrame:
    """Randomly rotate, zoom, shift and crop training photos and their masks, and standardise all photos.

    Cases selected for cropping are resized to ``uncropped_size`` and cropped to ``size``; the rest are resized to
    ``size``. Cases outside the training directory use the same fitted pipeline without its random stages.
    """
    draws = Draws(seed, "case_id")
    shift_range = (-max_shift, max_shift)
    ranges = dict(
        zip(
            IDENTITY_TRANSFORM,
            [(-max_angle, max_angle), zoom_range, shift_range, shift_range],
        )
    )
    max_offsets = {
        name: full_dim - crop_dim
        for name, full_dim, crop_dim in zip(CROP_ORIGIN_COLUMNS, uncropped_size, size)
    }
    random_stages = [
        _random_apply(
            draws.chance("move", move_chance),
            {name: draws.uniform(name, *ranges[name]) for name in ranges},
        ),
        _random_apply(
            draws.chance("crop", crop_chance),
            {name: draws.below(name, max_offsets[name] + 1) for name in max_offsets},
        ),
    ]

    def apply_affine(image: Column, is_mask: bool) -> Column:
        return transform_planes(
            image,
            F.lit(is_mask),
            F.col("angle"),
            F.col("zoom"),
            F.array("shift_x", "shift_y"),
        )

    def apply_resized_crop(image: Column, is_mask: bool) -> Column:
        resize_shape = F.when(F.col("crop_x").isNull(), F.lit(list(size))).otherwise(
            F.lit(list(uncropped_size))
        )
        return resize_and_crop(
            image,
            F.lit(is_mask),
            resize_shape,
            F.array(*map(F.zeroifnull, CROP_ORIGIN_COLUMNS)),
            size,
        )

    geometry_stages = [
        Step(partial(func, is_mask=IS_MASK_BY_COLUMN[name]), [name])
        for func in (apply_affine, apply_resized_crop)
        for name in IS_MASK_BY_COLUMN
    ]
    output_stages = [
        LearnedStep(Standardizer.fit),
        Step(lambda mask: mask.voxels, ["mask_pixels"]),
    ]
    cases = materialize(load_masked_photos(spark, data_dir)).withColumn(
        "is_train", F.col("photo.file_path").like("train%")
    )
    train = cases.filter("is_train")
    holdout = cases.filter("NOT is_train")
    train_pipeline = Pipeline(
        stages=[
            Step(_init_augmentation_columns),
            *random_stages,
            *geometry_stages,
            *output_stages,
        ]
    ).fit(train)
    eval_pipeline = PipelineModel(
        [stage for stage in train_pipeline.stages if stage not in random_stages]
    )
    samples = train_pipeline.transform(train).unionByName(
        eval_pipeline.transform(holdout)
    )
    return samples.select(
        "case_id",
        "is_train",
        *IDENTITY_TRANSFORM,
        *(F.col(name).cast("int") for name in CROP_ORIGIN_COLUMNS),
        *IS_MASK_BY_COLUMN
    )


def _init_augmentation_columns(cases: DataFrame) -> DataFrame:
    defaults = {
        name: F.lit(value)
        for name, value in (
            IDENTITY_TRANSFORM | dict.fromkeys(CROP_ORIGIN_COLUMNS)
        ).items()
    }
    return cases.withColumns(
        defaults | {"pixels": F.col("photo"), "mask_pixels": F.col("photo_mask")}
    )


def _random_apply(is_selected: Column, values: Mapping[str, Column]) -> Step:
    updates = {
        name: F.when(is_selected, value).otherwise(F.col(name))
        for name, value in values.items()
    }
    return Step(lambda cases: cases.withColumns(updates))
