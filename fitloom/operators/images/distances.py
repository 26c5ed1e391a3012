"""Exact Euclidean distance transform, linear in the number of voxels (Felzenszwalb and Huttenlocher, 2012)."""

import numpy as np

# Lines along an axis are independent, so they are processed in batches of about this many voxels.
VOXELS_AT_ONCE = 2**19


def squared_distance_transform(marked: np.ndarray) -> np.ndarray:
    """Return each voxel's squared distance to the nearest marked voxel. At least one voxel must be marked."""
    distances = np.where(marked, 0, sum(marked.shape))
    for axis in range(marked.ndim):
        lines = distances.reshape(len(distances), -1)
        step = max(VOXELS_AT_ONCE // len(lines), 1)
        transform_1d = _lower_envelope if axis else _squared_distances_1d
        for start in range(0, lines.shape[1], step):
            lines[:, start : start + step] = transform_1d(
                lines[:, start : start + step]
            )
        distances = np.moveaxis(lines.reshape(distances.shape), 0, -1)
    return distances


def _squared_distances_1d(gaps: np.ndarray) -> np.ndarray:
    """Compute the squared distance to the nearest zero in each column, using a forward and a backward scan.

    ``gaps`` is 0 at marked voxels and a large sentinel value elsewhere.
    """
    positions = np.arange(len(gaps))[:, None]
    forward = np.minimum.accumulate(gaps - positions)
    backward = np.minimum.accumulate((gaps + positions)[::-1])[::-1]
    return np.minimum(forward + positions, backward - positions) ** 2


def _lower_envelope(heights: np.ndarray) -> np.ndarray:
    """Compute the lower envelope of the parabolas ``heights[site] + (position - site) ** 2`` in each column.

    Each column keeps a stack of the parabolas on its envelope and the position where each one starts. Every iteration
    either pushes the next site or pops one, so the number of iterations is at most twice the column length.
    """
    n_positions, n_lines = heights.shape
    positions = np.arange(n_positions)[:, None]
    lines = np.arange(n_lines)
    intercepts = heights + positions**2
    stack_tops = np.zeros_like(lines)
    next_sites = np.ones_like(lines)
    sites = np.zeros(heights.shape, np.intp)
    starts = np.full(heights.shape, -np.inf)
    while len(lines := lines[next_sites[lines] < n_positions]):
        site, top = next_sites[lines], stack_tops[lines]
        top_site = sites[top, lines]
        intersection = (intercepts[site, lines] - intercepts[top_site, lines]) / (
            2 * (site - top_site)
        )
        should_push = intersection > starts[top, lines]
        sites[top + 1, lines], starts[top + 1, lines] = site, intersection
        next_sites[lines], stack_tops[lines] = (
            site + should_push,
            top + 2 * should_push - 1,
        )
    levels, lines = np.nonzero((positions <= stack_tops) & (starts <= n_positions - 1))
    nearest = np.zeros_like(sites)
    np.maximum.at(
        nearest,
        (np.ceil(starts[levels, lines].clip(0)).astype(np.intp), lines),
        sites[levels, lines],
    )
    nearest = np.maximum.accumulate(nearest)
    return np.take_along_axis(heights, nearest, 0) + (positions - nearest) ** 2
