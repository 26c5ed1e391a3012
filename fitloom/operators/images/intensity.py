"""Intensity transforms based on per-image statistics. Each takes and returns an image column."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.images import WHITE
from fitloom.operators.images.volumes import map_volumes


def z_score(image: Column, eps: float = 1e-3) -> Column:
    """Standardise each image by its own mean and population standard deviation, as is usual for PET."""
    return map_volumes(_standardize, image, F.lit(eps))


def rescale_intensity(image: Column, out_max: float = 1.0) -> Column:
    """Min-max scale each image to ``0 .. out_max``. A constant image becomes all zeros."""
    return map_volumes(
        lambda volume, hi: (volume - volume.min()) / (np.ptp(volume) or 1) * hi,
        image,
        F.lit(out_max),
    )


def adjust_gamma(
    image: Column, gamma: float | Column, invert: bool = False, keep_stats: bool = False
) -> Column:
    """Apply gamma correction over each image's own intensity range.

    ``invert`` applies the curve to the inverted intensities. ``keep_stats`` restores the original mean and standard
    deviation.
    """

    def apply_gamma(volume: np.ndarray, exponent: float) -> np.ndarray:
        start, span = (
            (volume.max(), -np.ptp(volume))
            if invert
            else (volume.min(), np.ptp(volume))
        )
        corrected = (
            start + span * (np.abs(volume - start) / (abs(span) + 1e-7)) ** exponent
        )
        return (
            _standardize(corrected, 1e-8) * volume.std() + volume.mean()
            if keep_stats
            else corrected
        )

    return map_volumes(apply_gamma, image, F.lit(gamma))


def apply_gamma_and_noise(
    photo: Column, gamma: Column, noise_var: Column, seed: Column
) -> Column:
    """Scale a photo to 0..1, apply ``gamma``, add Gaussian noise seeded by the row's ``seed`` and clip to 0..1."""

    def augment(
        volume: np.ndarray, power: float, variance: float, row_seed: int
    ) -> np.ndarray:
        return (
            np.random.default_rng(row_seed % 2**64)
            .normal((volume / WHITE) ** power, np.sqrt(variance))
            .clip(0, 1)
        )

    return map_volumes(augment, photo, gamma, noise_var, seed)


def _standardize(volume: np.ndarray, eps: float) -> np.ndarray:
    return (volume - volume.mean()) / (volume.std() + eps)
