"""Edge-preserving smoothing filters. They take and return single-channel images."""

import math
from itertools import product

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.images import WHITE
from fitloom.operators.images.volumes import map_volumes

# Contributions of red, green and blue to perceived brightness.
LUMINANCE_WEIGHTS = (0.2125, 0.7154, 0.0721)
# Bilateral kernel radius along each axis, in multiples of the spatial sigma.
BILATERAL_RADIUS_SIGMAS = 2.5
VARIANCE_DECIMALS = 12
# Filters hold many intermediate values per pixel, so they process strips of rows with about this many values each.
STRIP_VALUES = 2**16


def to_grayscale(photo: Column) -> Column:
    """Convert an RGB photo to luminance in the range 0..1."""
    return map_volumes(
        lambda rgb, white: np.tensordot(LUMINANCE_WEIGHTS, rgb, 1)[None] / white,
        photo,
        F.lit(WHITE),
    )


def bilateral(image: Column, sigma_spatial: float, sigma_range: float) -> Column:
    """Apply a bilateral filter: a local mean with Gaussian weights on spatial distance and intensity difference."""

    def apply_filter(volume: np.ndarray, radius: int) -> np.ndarray:
        (plane,) = volume
        radius_y, radius_x = np.minimum(radius, np.array(plane.shape) - 1)
        padded = (
            np.pad(values, ((0, 0), (radius_x, radius_x)))
            for values in (plane, np.ones_like(plane[:1]))
        )
        windows, in_bounds = (
            sliding_window_view(values, 2 * radius_x + 1, axis=1) for values in padded
        )
        x_weights = in_bounds * np.exp(
            -0.5 * (np.arange(-radius_x, radius_x + 1) / sigma_spatial) ** 2
        )
        weighted_sums = np.zeros_like(plane)
        weight_totals = np.zeros_like(plane)
        for dy in range(-radius_y, radius_y + 1):
            for rows in _split_into_strips(
                max(-dy, 0), len(plane) - max(dy, 0), windows[0].size
            ):
                neighbours = windows[rows.start + dy : rows.stop + dy]
                intensity_diff = (neighbours - plane[rows, :, None]) / sigma_range
                weights = x_weights * np.exp(
                    -0.5 * (intensity_diff**2 + (dy / sigma_spatial) ** 2)
                )
                weighted_sums[rows] += np.einsum("yxk,yxk->yx", weights, neighbours)
                weight_totals[rows] += weights.sum(axis=2)
        return (weighted_sums / weight_totals)[None]

    return map_volumes(
        apply_filter, image, F.lit(math.ceil(BILATERAL_RADIUS_SIGMAS * sigma_spatial))
    )


def kuwahara(image: Column, radius: int) -> Column:
    """Apply a Kuwahara filter: replace each pixel with the mean of the lowest-variance quadrant around it.

    Ties go to the lowest mean. Pixels have binomial weights by distance, and the border uses reflect padding.
    """

    def apply_filter(volume: np.ndarray, r: int) -> np.ndarray:
        weights_1d = np.array(
            [math.comb(2 * r, r + offset) for offset in range(r + 1)], float
        )
        weights = np.outer(weights_1d, weights_1d) / weights_1d.sum() ** 2
        windows = sliding_window_view(
            np.pad(volume[0], r, "reflect"), (2 * r + 1, 2 * r + 1)
        )
        smoothed = np.empty_like(volume)
        for rows in _split_into_strips(0, len(windows), windows[0].size):
            quadrants = np.array(
                [
                    windows[rows, :, r::dy, r::dx]
                    for dy, dx in product((-1, 1), repeat=2)
                ]
            )
            means = np.tensordot(quadrants, weights)
            variances = np.tensordot(
                (quadrants - means[..., None, None]) ** 2, weights
            ).round(VARIANCE_DECIMALS)
            smoothed[0, rows] = np.where(
                variances == variances.min(axis=0), means, np.inf
            ).min(axis=0)
        return smoothed

    return map_volumes(apply_filter, image, F.lit(radius))


def _split_into_strips(start: int, stop: int, values_per_row: int) -> list[slice]:
    height = max(STRIP_VALUES // values_per_row, 1)
    return [slice(top, min(top + height, stop)) for top in range(start, stop, height)]
