import cmath
import gzip
import math
import struct
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from fitloom.plans import imaging
from tests.support import (
    assert_rows,
    finite_vector,
    read_csv,
    read_table,
    run_sql,
    runs_job,
    same,
)

SCAN_KINDS = ("ct", "pt", "mask")


@pytest.fixture(scope="module")
def files(tables):
    return read_image_files(tables)


def read_image_files(data_dir):
    """Read the image file rows and attach a ``volume`` array indexed by [z, y, x], or None if invalid."""
    rows = read_table(data_dir, "image_files")
    for row in rows:
        shape = (row.nz or 0, row.ny or 0, row.nx or 0)
        is_valid = min(shape) > 0 and finite_vector(row.voxels, math.prod(shape))
        row.volume = np.reshape(row.voxels, shape) if is_valid else None
    return rows


def sound(files, *kinds):
    return [file for file in files if file.kind in kinds and file.volume is not None]


def pair_volumes_by_case(files, kind, other_kind):
    others = {file.case_id: file.volume for file in sound(files, other_kind)}
    return {
        file.case_id: (file.volume, others[file.case_id])
        for file in sound(files, kind)
        if file.case_id in others
    }


def expected_masked_photos(files):
    pairs = pair_volumes_by_case(files, "photo", "photo_mask")
    return {
        key: (photo, mask)
        for key, (photo, mask) in pairs.items()
        if len(photo) == 3 and mask.shape == photo[:1].shape
    }


def expected_distances(files):
    def get_surface_voxels(region):
        voxels = set(map(tuple, np.argwhere(region)))
        offsets = [*np.eye(3, dtype=int), *-np.eye(3, dtype=int)]
        return np.array(
            [
                voxel
                for voxel in voxels
                if any(tuple(voxel + offset) not in voxels for offset in offsets)
            ]
        )

    for model in ("prob_a", "prob_b"):
        for case_id, (prediction, truth) in pair_volumes_by_case(
            files, model, "mask"
        ).items():
            if prediction.shape == truth.shape:
                pred_surface = get_surface_voxels(prediction > 0.5)
                true_surface = get_surface_voxels(truth != 0)
                distance = None
                if len(pred_surface) and len(true_surface):
                    distance_matrix = np.linalg.norm(
                        pred_surface[:, None] - true_surface, axis=2
                    )
                    distance = max(
                        np.percentile(distance_matrix.min(axis=axis), 95)
                        for axis in (0, 1)
                    )
                yield case_id, model, len(pred_surface), len(true_surface), distance


@runs_job(imaging.scan_case_prepare)
def test_cases_are_validated_and_stacked(ran, files):
    cases, expected = defaultdict(dict), []
    for file in files:
        if file.kind in SCAN_KINDS:
            cases[file.case_id][file.kind] = file
    for case_id, case in cases.items():
        stacked = None
        if not {"ct", "pt"} <= case.keys():
            status = "incomplete"
        elif any(file.volume is None for file in case.values()):
            status = "unreadable"
        elif len({file.volume.shape for file in case.values()}) > 1:
            status = "mismatch"
        else:
            status = "ok" if "mask" in case else "unlabelled"
            ct = case["ct"].volume
            pt = case["pt"].volume
            stacked = np.stack(
                [ct.clip(-1024, 1024) / 1024, (pt - pt.mean()) / (pt.std() + 1e-3)],
                axis=-1,
            ).ravel()
        expected.append(
            (
                case_id,
                *(
                    case[kind].file_path if kind in case else None
                    for kind in SCAN_KINDS
                ),
                status,
                stacked,
            )
        )
    assert_rows(ran.rows, expected)
    usable_test_ids = pq.read_table(f"{ran.out}/usable=true/data_split=test")[
        "case_id"
    ].to_pylist()
    assert set(usable_test_ids) == {
        row[0] for row in expected if row[-1] is not None and row[1].startswith("test")
    }


@runs_job(imaging.scan_resample)
def test_resampling_matches_interpolation_along_each_axis(ran, files):
    def resample_1d(line, spacing, nearest):
        positions = np.arange(math.ceil(len(line) * spacing)) / spacing
        values = np.interp(
            np.floor(positions + 0.5) if nearest else positions,
            np.arange(len(line)),
            line,
        )
        return values * (positions < len(line) - 0.5)

    expected = []
    for file in sound(files, *SCAN_KINDS):
        if finite_vector(file.spacing, 3) and min(file.spacing) > 0:
            volume = file.volume
            for axis, spacing in enumerate(reversed(file.spacing)):
                volume = np.apply_along_axis(
                    resample_1d, axis, volume, spacing, file.kind == "mask"
                )
            expected.append(
                (file.case_id, file.kind, *volume.shape[::-1], volume.ravel())
            )
    assert_rows(ran.rows, expected)


@runs_job(imaging.scan_gamma)
def test_gamma_curves(ran, files):
    def apply_gamma(values):
        return ((values - values.min()) / (np.ptp(values) + 1e-7)) ** 2 * np.ptp(
            values
        ) + values.min()

    expected = []
    for file in sound(files, "pt"):
        values = file.volume.ravel()
        inverted = apply_gamma(-values)
        expected.append(
            (
                file.case_id,
                apply_gamma(values),
                values.mean()
                - (inverted - inverted.mean()) / (inverted.std() + 1e-8) * values.std(),
            )
        )
    assert_rows(ran.rows, expected)


@runs_job(imaging.scan_flip_crop_pad)
def test_flip_transpose_and_pad(ran, files):
    def transform(volume):
        return np.pad(volume[:, :, ::-1].transpose(0, 2, 1), (0, 16))[
            :10, :14, :16
        ].ravel()

    expected = [
        (file.case_id, file.kind, transform(file.volume))
        for file in sound(files, *SCAN_KINDS)
    ]
    assert_rows(ran.rows, expected)


@pytest.mark.parametrize("folder", ["tables", "large_tables"])
def test_patches_are_cropped_at_reported_origin(spark, request, folder):
    folder = request.getfixturevalue(folder)
    size = np.array([8, 8, 4])
    pairs = pair_volumes_by_case(read_image_files(folder), "ct", "mask")
    rows = imaging.scan_foreground_patches(spark, folder).collect()
    n_with_foreground = sum(row.centre is not None for row in rows)
    assert abs(
        sum(row.targeted for row in rows) - n_with_foreground / 2
    ) < 1.5 * math.sqrt(n_with_foreground)
    valid_ids = {
        key
        for key, (ct, mask) in pairs.items()
        if ct.shape == mask.shape and (ct.shape[::-1] >= size).all()
    }
    assert {row.case_id for row in rows} == valid_ids
    for row in rows:
        ct, mask = pairs[row.case_id]
        foreground = np.argwhere(mask.T)
        max_origin = ct.shape[::-1] - size
        assert same(
            row.centre,
            (
                (foreground.min(axis=0) + foreground.max(axis=0)) // 2
                if len(foreground)
                else None
            ),
        )
        low, high = (
            np.clip([row.centre - size, row.centre], 0, max_origin)
            if row.targeted
            else (0 * max_origin, max_origin)
        )
        assert ((low <= row.origin) & (row.origin <= high)).all()
        window = tuple(
            slice(start, start + length) for start, length in zip(row.origin, size)
        )[::-1]
        assert same(
            [row.ct_patch, row.mask_patch], [ct[window].ravel(), mask[window].ravel()]
        )


@runs_job(imaging.scan_augment)
def test_flips_and_rotations_are_consistent_within_each_case(ran, files):
    rows = ran.rows
    volumes = {
        (file.case_id, file.kind): file.volume for file in sound(files, *SCAN_KINDS)
    }
    assert {row[:2] for row in rows} == volumes.keys()
    assert len({(row.case_id, *row.flips, *row.degrees) for row in rows}) == len(
        {row.case_id for row in rows}
    )
    for row in rows:
        source = volumes[row[:2]]
        assert (row.nz, row.ny, row.nx) == source.shape
        assert row.kind != "mask" or set(row.voxels) <= {0, *source.ravel()}
        if not any(row.degrees):
            assert same(
                row.voxels, np.flip(source, np.flatnonzero(row.flips[::-1])).ravel()
            )


@runs_job(imaging.photo_normalize)
def test_channels_are_standardised_over_all_photos(ran, files):
    photos = {
        file.case_id: file.volume.reshape(3, -1) / 255
        for file in sound(files, "photo")
        if file.nz == 3
    }
    all_pixels = np.hstack(list(photos.values()))
    means = all_pixels.mean(axis=1)
    stds = all_pixels.std(axis=1)
    expected = [
        (key, means, stds, ((photo.T - means) / stds).T.ravel())
        for key, photo in photos.items()
    ]
    assert_rows(ran.rows, expected)


@runs_job(imaging.paired_photo_split)
def test_paired_photos_are_split_in_half(ran, files):
    expected = []
    for file in sound(files, "photo"):
        half = file.nx // 2
        scaled = file.volume / 127.5 - 1
        expected += (
            [
                (
                    file.case_id,
                    half,
                    scaled[..., :half].ravel(),
                    scaled[..., half : 2 * half].ravel(),
                )
            ]
            if half
            else []
        )
    assert_rows(ran.rows, expected)


@runs_job(imaging.photo_mask_overlay)
def test_mask_overlay_and_contrast_stretch(ran, files):
    expected = [
        (
            key,
            (0.8 * photo / 255 + 0.2 * (mask != 0)).ravel(),
            ((photo - photo.min()) / (np.ptp(photo) or 1)).ravel(),
        )
        for key, (photo, mask) in expected_masked_photos(files).items()
    ]
    assert_rows(ran.rows, expected)


@runs_job(imaging.photo_resize_rotate)
def test_rotation_matches_per_pixel_interpolation(ran, files):
    cos, sin = math.sqrt(3) / 2, 0.5

    def interpolate_pixel(file, z, j, i):
        u, v = (i + 0.5) / 32 - 0.5, (j + 0.5) / 32 - 0.5
        x, y = (u * cos - v * sin + 0.5) * file.nx - 0.5, (
            u * sin + v * cos + 0.5
        ) * file.ny - 0.5
        if file.kind == "photo_mask":
            x, y = math.floor(x + 0.5), math.floor(y + 0.5)
        neighbours = product(
            {math.floor(x), math.ceil(x)}, {math.floor(y), math.ceil(y)}
        )
        in_bounds = (
            (a, b) for a, b in neighbours if 0 <= a < file.nx and 0 <= b < file.ny
        )
        return sum(
            file.volume[z, b, a] * (1 - abs(x - a)) * (1 - abs(y - b))
            for a, b in in_bounds
        )

    expected = [
        (
            file.case_id,
            file.kind,
            [interpolate_pixel(file, *index) for index in np.ndindex(file.nz, 32, 32)],
        )
        for file in sound(files, "photo", "photo_mask")
    ]
    assert_rows(ran.rows, expected)


@runs_job(imaging.photo_augment, copies=60)
def test_augmented_masks_stay_aligned_with_photos(ran, files):
    pairs = expected_masked_photos(files)
    rng = np.random.default_rng(0)
    rows = ran.rows
    assert_rows([row[:2] for row in rows], product(pairs, range(60)))
    noise, simulated = [], []
    for row in rows:
        flips = [axis for axis, flag in ((2, row.flip_x), (1, row.flip_y)) if flag]
        photo, mask = (
            np.flip(v, flips).transpose((0, 2, 1) if row.transposed else (0, 1, 2))
            for v in pairs[row.case_id]
        )
        assert (
            row.mask_pixels == mask.ravel().tolist()
            and 0.5 <= row.gamma <= 2
            and 0.03 <= row.noise_var <= 0.1
        )
        clean = (photo.ravel() / 255) ** row.gamma
        noise += list(row.pixels - clean)
        simulated += list(
            rng.normal(clean, math.sqrt(row.noise_var)).clip(0, 1) - clean
        )
    assert len({row[2:5] for row in rows}) == 8
    assert [np.mean(noise), np.std(noise)] == pytest.approx(
        [np.mean(simulated), np.std(simulated)], abs=0.005
    )


@runs_job(imaging.segmentation_hausdorff)
def test_hausdorff_matches_brute_force_surface_distances(ran, files):
    assert_rows(ran.rows, expected_distances(files))


@runs_job(imaging.segmentation_advantage)
def test_advantage_over_stored_baseline(ran, tables, files):
    dice = {row[:2]: row[2] for row in run_sql(imaging.segmentation_overlap, tables)[1]}
    focal_losses = [
        row[5]
        for row in run_sql(imaging.segmentation_losses, tables)[1]
        if row[1] == "prob_b"
    ]
    distances = {row[:2]: row[4] for row in expected_distances(files)}
    expected = []
    for case_id in (case_id for case_id, model in dice if model == "prob_b"):
        baseline = (case_id, "prob_a")
        candidate = (case_id, "prob_b")
        distance_reduction = (
            None
            if distances[candidate] is None
            else (distances.get(baseline) or 0.0) - distances[candidate]
        )
        expected.append(
            (
                case_id,
                dice[candidate],
                dice.get(baseline, 0.0),
                dice[candidate] - dice.get(baseline, 0.0),
                distance_reduction,
            )
        )
    loss = -np.mean([row[3] for row in expected]) * np.mean(focal_losses)
    assert_rows(ran.rows, [(*row, loss) for row in expected])


def sampled(volume, x, y, nearest):
    """Sample all channels at (x, y) using nearest-neighbour or bilinear interpolation with zero padding."""

    def get_pixel(column, row):
        in_bounds = 0 <= row < volume.shape[1] and 0 <= column < volume.shape[2]
        return volume[:, row, column] if in_bounds else np.zeros(len(volume))

    if nearest:
        return get_pixel(math.floor(x + 0.5), math.floor(y + 0.5))
    corners = product(*((math.floor(value), math.floor(value) + 1) for value in (x, y)))
    return sum(
        (1 - abs(x - column)) * (1 - abs(y - row)) * get_pixel(column, row)
        for column, row in corners
    )


def reference_augment(volume, params, nearest):
    _, ny, nx = volume.shape
    centre = complex(nx - 1, ny - 1) / 2
    shift = complex(params.shift_x * nx, params.shift_y * ny)
    # The y axis points down, so an anticlockwise rotation uses the negated angle.
    scaled_rotation = cmath.rect(params.zoom, -math.radians(params.angle))
    source_points = [
        (complex(x, y) - shift - centre) / scaled_rotation + centre
        for y in range(ny)
        for x in range(nx)
    ]
    warped = np.transpose(
        [sampled(volume, point.real, point.imag, nearest) for point in source_points]
    ).reshape(volume.shape)
    sizes, crop_origin = (
        ((32, 32), (0, 0))
        if params.crop_x is None
        else ((48, 36), (params.crop_x, params.crop_y))
    )
    xs, ys = (
        [
            min(max((start + i + 0.5) * old_size / new_size - 0.5, 0), old_size - 1)
            for i in range(32)
        ]
        for old_size, new_size, start in zip((nx, ny), sizes, crop_origin)
    )
    return np.transpose([sampled(warped, x, y, nearest) for y in ys for x in xs])


@runs_job(imaging.photo_training_samples, on="medium_tables")
def test_training_samples_match_reference_augmentation(ran):
    files = read_image_files(ran.folder)
    cases = expected_masked_photos(files)
    paths = {file.case_id: file.file_path for file in sound(files, "photo")}
    assert_rows(
        [row[:2] for row in ran.rows],
        [(key, paths[key].startswith("train")) for key in cases],
    )
    train_pixels = np.hstack(
        [cases[row.case_id][0].reshape(3, -1) for row in ran.rows if row.is_train]
    )
    assert {row.angle == 0 for row in ran.rows if row.is_train} == {True, False}
    assert {row[2:8] for row in ran.rows if not row.is_train} == {
        (0, 1, 0, 0, None, None)
    }
    for row in ran.rows:
        photo, mask = cases[row.case_id]
        pixels = (
            reference_augment(photo, row, False) - train_pixels.mean(axis=1)[:, None]
        ) / train_pixels.std(axis=1)[:, None]
        assert same(row.pixels, pixels.ravel()) and same(
            row.mask_pixels, reference_augment(mask, row, True).ravel()
        )


@runs_job(
    imaging.photo_training_samples,
    on="large_tables",
    size=(2, 2),
    uncropped_size=(5, 3),
)
def test_augmentation_params_have_expected_probabilities_and_ranges(ran):
    train = [row for row in ran.rows if row.is_train]
    affine_params = (
        np.array([row[2:6] for row in train if row.angle]) - [0, 1, 0, 0]
    ) / [90, 0.5, 0.25, 0.25]
    assert len(affine_params) / len(train) == pytest.approx(0.5, abs=0.15)
    assert (
        affine_params.max(axis=0)
        == pytest.approx([0.9] * 4, abs=0.1)
        == -affine_params.min(axis=0)
    )
    assert np.abs(affine_params.mean(axis=0)).max() < 5 / math.sqrt(
        3 * len(affine_params)
    )
    assert {row[6:8] for row in train} == {(None, None), *product(range(4), range(2))}


@runs_job(imaging.photo_denoise)
def test_denoising_filters_match_per_pixel_reference(ran, files):
    photos = {
        file.case_id: file.volume
        for file in sound(files, "photo")
        if file.nz == 3 and min(file.nx, file.ny) > 2
    }
    assert sorted(row.case_id for row in ran.rows) == sorted(photos)
    for row in ran.rows:
        grey = (
            np.average(photos[row.case_id], axis=0, weights=[0.2125, 0.7154, 0.0721])
            / 255
        )
        (rows, columns), padded = np.indices(grey.shape), np.pad(grey, 2, "reflect")
        for i in range(0, grey.size, 1 + grey.size // 200):
            y, x = divmod(i, grey.shape[1])
            weights = np.exp(
                -((np.hypot(rows - y, columns - x) / 15) ** 2) / 2
                - ((grey - grey[y, x]) / 0.08) ** 2 / 2
            )
            weights *= np.maximum(abs(rows - y), abs(columns - x)) <= 38
            quadrant_stats = []
            for dy, dx in product((-1, 1), repeat=2):
                quadrant = padded[
                    np.ix_(y + 2 + dy * np.arange(3), x + 2 + dx * np.arange(3))
                ]
                weighted_samples = np.repeat(
                    quadrant.ravel(), np.outer([6, 4, 1], [6, 4, 1]).ravel()
                )
                quadrant_stats.append(
                    (round(weighted_samples.var(), 12), weighted_samples.mean())
                )
            assert same(
                [row.bilateral[i], row.kuwahara[i]],
                [np.average(grey, weights=weights), min(quadrant_stats)[1]],
            )


@runs_job(imaging.encoded_file_decoding, on="large_tables")
def test_encoded_files_are_decoded_or_reported_as_unreadable(ran):
    contents = {
        row.file_path: row.content for row in read_table(ran.folder, "encoded_files")
    }
    decoded = [row for row in ran.rows if row.problem is None]
    assert sorted(row.path for row in ran.rows) == sorted(contents) and len(
        decoded
    ) > 0.9 * len(contents)
    assert all(
        len(row.voxels) == row.nx * row.ny * row.nz and contents[row.path]
        for row in decoded
    )
    assert len(read_csv(f"{ran.out}/unreadable")) == len(contents) - len(decoded) > 0


@runs_job(imaging.encoded_file_decoding, on="medium_tables")
def test_decoded_scans_and_photos_match_reference_decoders(ran, spark, tmp_path):
    contents = {
        row.file_path: row.content for row in read_table(ran.folder, "encoded_files")
    }
    decoded = [row for row in ran.rows if row.problem is None]
    scans, photos = (
        [row for row in decoded if extension in row.path.lower()]
        for extension in (".nii", ".tif")
    )
    for row in scans:
        data = (
            gzip.decompress(raw_bytes)
            if (raw_bytes := contents[row.path])[0] == 0x1F
            else raw_bytes
        )
        endian = "<" if data[0] else ">"
        *shape, datatype, offset, slope, intercept = struct.unpack_from(
            f"{endian}42x3h22xh36x3f", data
        )
        values = struct.unpack_from(
            f"{endian}{math.prod(shape)}" + {2: "B", 4: "h", 16: "f"}[datatype],
            data,
            int(offset),
        )
        scaled = (
            [value * slope + intercept for value in values]
            if abs(slope) > 0
            else values
        )
        assert same(
            [row.nx, row.ny, row.nz, row.voxels], [*shape, scaled], tolerance=1e-4
        )
    for index, row in enumerate(photos):
        (tmp_path / str(index)).write_bytes(contents[row.path])
    images = spark.read.load(str(tmp_path), "image").select("image.*").collect()
    assert scans and len(images) == len(photos) > 0
    for image in images:
        row, pixels = photos[int(image.origin.rpartition("/")[2])], np.frombuffer(
            image.data, np.uint8
        )
        planes = pixels.reshape(image.height, image.width, -1)[..., ::-1].transpose(
            2, 0, 1
        )
        assert np.array_equal(np.reshape(row.voxels, (row.nz, row.ny, row.nx)), planes)


@runs_job(imaging.scan_resample_tiles, tile_side=16)
def test_tiles_reconstruct_resampled_scans(ran, spark):
    full_scans = imaging.scan_resample(spark, ran.folder).collect()
    residuals = {
        row[:2]: np.reshape(row.voxels, (row.nz, row.ny, row.nx)) for row in full_scans
    }
    for tile in ran.rows:
        (x, y, z), voxels = tile.origin, np.reshape(
            tile.voxels, (tile.nz, tile.ny, tile.nx)
        )
        assert max(voxels.shape) <= 16 and residuals[tile[:2]].shape == tuple(
            tile.shape[::-1]
        )
        residuals[tile[:2]][z : z + tile.nz, y : y + tile.ny, x : x + tile.nx] -= (
            voxels + 1
        )
    assert all(np.allclose(residual, -1) for residual in residuals.values())
