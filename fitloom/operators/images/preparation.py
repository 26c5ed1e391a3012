"""Prepare training samples from image files: manifests, pairing, normalisation, patch sampling and augmentation."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.arrays import indices
from fitloom.functions.draws import Draws
from fitloom.functions.images import AXES, WHITE, foreground_centre
from fitloom.functions.numbers import clip, safe_divide, truncating_div
from fitloom.functions.text import first_number
from fitloom.operators.images.intensity import apply_gamma_and_noise
from fitloom.operators.images.resampling import reindex
from fitloom.operators.ordering import with_row_index


def build_file_manifest(files_df: DataFrame) -> DataFrame:
    """Parse each ``path`` of the form ``split/class_folder/file`` and add a 1-based ``place`` in natural sort order."""
    path_parts = F.split("path", "/")
    labelled_df = files_df.select(
        "path",
        F.element_at(path_parts, -1).alias("file_name"),
        F.when(F.array_size(path_parts) > 1, path_parts[0]).alias("data_split"),
        F.translate(F.try_element_at(path_parts, F.lit(-2)), "_", " ").alias("label"),
        first_number(F.element_at(path_parts, -1)).alias("file_number"),
    )
    indexed_df = with_row_index(
        labelled_df, [F.asc_nulls_last("file_number"), "path"], name="place"
    )
    return indexed_df.withColumn("place", F.col("place") + 1)


def pair_case_files(
    files_df: DataFrame, case: str, kind: str, kinds: Sequence[str], value: Column
) -> DataFrame:
    """Pivot to one row per case, with a column per file kind that holds the file's ``value``, or null if missing."""
    columns = (
        F.any_value(F.when(F.col(kind) == name, value), True).alias(name)
        for name in kinds
    )
    return files_df.filter(F.col(kind).isin(*kinds)).groupBy(case).agg(*columns)


@dataclass(frozen=True)
class ChannelStatistics:
    """Per-channel mean and population standard deviation on a 0..1 scale. Precomputed values can be passed in."""

    means: list[float]
    stds: list[float]

    @classmethod
    def fit(cls, photos_df: DataFrame, image: Column) -> "ChannelStatistics":
        """Compute the statistics over all pixels of all photos, so larger photos have more weight."""
        pixels = photos_df.select(
            (image.nx * image.ny).alias("plane"),
            F.posexplode(image.voxels).alias("at", "value"),
        )
        by_channel = pixels.groupBy(truncating_div(F.col("at"), F.col("plane")))
        rows = sorted(
            by_channel.agg(
                F.avg("value") / WHITE, F.stddev_pop("value") / WHITE
            ).collect()
        )
        return cls([mean for _, mean, _ in rows], [std for _, _, std in rows])

    def normalize(self, image: Column) -> Column:
        """Return the standardised voxels. A channel with zero standard deviation becomes all zeros."""
        return self._per_channel(
            image, lambda value, mean, std: safe_divide(value / WHITE - mean, std, 0.0)
        )

    def restore(self, image: Column) -> Column:
        """Invert :meth:`normalize`."""
        return self._per_channel(
            image, lambda value, mean, std: (value * std + mean) * WHITE
        )

    def _per_channel(
        self, image: Column, func: Callable[[Column, Column, Column], Column]
    ) -> Column:
        means, stds = (
            F.lit(values).cast("array<double>") for values in (self.means, self.stds)
        )

        def transform_voxel(value: Column, index: Column) -> Column:
            channel = truncating_div(index, image.nx * image.ny)
            return func(value, means[channel], stds[channel])

        return F.transform(image.voxels, transform_voxel)


def sample_foreground_patches(
    cases_df: DataFrame,
    key: str,
    images: Sequence[str],
    mask: str,
    size: Sequence[int],
    targeted_share: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Crop the same random patch from each of a case's ``images``, as ``<image>_patch``. Their shapes must match.

    Foreground regions are small, so a fraction of the patches is ``targeted`` to contain or border the mask's
    ``centre``. Cases that are smaller than the patch are dropped.
    """
    draws = Draws(seed, key)
    max_origin = [F.col(mask)[axis] - length for axis, length in zip(AXES, size)]

    def sample_origin(axis: int) -> Column:
        near_centre = clip(
            F.col("centre")[axis] - draws.below(f"near/{axis}", size[axis] + 1),
            0,
            max_origin[axis],
        )
        return (
            F.when(F.col("targeted"), near_centre)
            .otherwise(draws.below(f"anywhere/{axis}", max_origin[axis] + 1))
            .cast("int")
        )

    origins_df = (
        cases_df.filter(F.least(*max_origin) >= 0)
        .withColumn("centre", foreground_centre(F.col(mask)))
        .withColumn(
            "targeted",
            F.col("centre").isNotNull() & draws.chance("targeted", targeted_share),
        )
        .withColumn("origin", F.array(*map(sample_origin, range(3))))
    )

    def extract_patch(name: str) -> Column:
        patch = reindex(
            F.col(name), origin=[F.col("origin")[axis] for axis in range(3)], shape=size
        )
        return patch.voxels.cast("array<float>").alias(f"{name}_patch")

    return origins_df.select(
        key, "centre", "targeted", "origin", *map(extract_patch, images)
    )


def augment(
    cases_df: DataFrame,
    key: str,
    photo: str,
    mask: str,
    copies: int = 4,
    gamma: tuple[float, float] = (0.5, 2.0),
    noise_var: tuple[float, float] = (0.03, 0.1),
    seed: int = 0,
) -> DataFrame:
    """Generate augmented copies of each photo: ``pixels`` in 0..1, ``mask_pixels`` and the sampled parameters.

    The same flips and transpose are applied to the photo and its mask. Gamma and Gaussian noise affect only the photo.
    """
    draws = Draws(seed, key, "copy_no")
    params = {
        name: draws.chance(name, 0.5) for name in ("flip_x", "flip_y", "transposed")
    }
    params |= {
        "gamma": draws.uniform("gamma", *gamma),
        "noise_var": draws.uniform("noise_var", *noise_var),
    }
    swap_xy = F.col("transposed").cast("int")
    orient = partial(
        reindex,
        flips=(F.col("flip_x"), F.col("flip_y"), False),
        axes=(swap_xy, 1 - swap_xy, 2),
    )
    pixels = apply_gamma_and_noise(
        orient(F.col(photo)), F.col("gamma"), F.col("noise_var"), draws.bits("noise")
    ).voxels
    mask_pixels = orient(F.col(mask)).voxels
    copies_df = cases_df.withColumn(
        "copy_no", F.explode(indices(F.lit(copies)))
    ).withColumns(params)
    return copies_df.select(
        key,
        "copy_no",
        *params,
        pixels.alias("pixels"),
        mask_pixels.alias("mask_pixels"),
    )
