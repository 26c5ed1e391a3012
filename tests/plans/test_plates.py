import json
import math
from collections import Counter
from fractions import Fraction
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pytest

from fitloom.plans import plates
from fitloom.sources.tables import SCHEMAS
from tests.support import (
    assert_rows,
    finite,
    finite_vector,
    read_csv,
    read_table,
    runs_job,
)


@pytest.fixture(scope="module")
def photos(tables):
    return sorted(read_table(tables, "car_photos"), key=lambda photo: photo.photo_id)


def is_point(point):
    return point is not None and len(point) == 2 and None not in point


def iter_valid_quads(photos):
    for photo in photos:
        for plate_no, plate in enumerate(photo.nums or []):
            if (
                plate
                and plate["box"]
                and len(plate["box"]) == 4
                and all(map(is_point, plate["box"]))
            ):
                yield photo, plate_no, np.array(plate["box"]), plate["text"]


@runs_job(plates.plate_geometry)
def test_geometry(ran, photos):
    expected = []
    for photo, plate_no, box, _ in iter_valid_quads(photos):
        points = box.clip(0)
        coord_sums = points.sum(axis=1)
        coord_diffs = points[:, 1] - points[:, 0]
        corners = points[
            [
                coord_sums.argmin(),
                coord_diffs.argmin(),
                coord_sums.argmax(),
                coord_diffs.argmax(),
            ]
        ]
        sides = [
            math.isqrt(((corners[i] - corners[i - 3]) ** 2).sum()) for i in range(4)
        ]
        bounds = [*points.min(axis=0).tolist(), *points.max(axis=0).tolist()]
        expected.append(
            (
                photo.photo_id,
                plate_no,
                *bounds,
                corners.ravel(),
                max(sides[::2]),
                max(sides[1::2]),
            )
        )
    assert_rows(ran.rows, expected)


@runs_job(plates.plate_masks)
def test_mask_runs_match_point_in_polygon_reference(ran, photos):
    expected = []
    for photo, plate_no, box, _ in iter_valid_quads(photos):
        edges = list(pairwise([*box.tolist(), box[0].tolist()]))
        for y in range(
            max(box[:, 1].min(), 0), min(box[:, 1].max() + 1, photo.height or 0)
        ):
            xs = np.arange(photo.width or 0)
            inside = np.zeros(len(xs), bool)
            on_boundary = np.zeros(len(xs), bool)
            for (x1, y1), (x2, y2) in edges:
                if y1 == y2 == y:
                    on_boundary |= (min(x1, x2) <= xs) & (xs <= max(x1, x2))
                elif min(y1, y2) <= y <= max(y1, y2):
                    crossing = x1 + Fraction((y - y1) * (x2 - x1), y2 - y1)
                    on_boundary |= xs * crossing.denominator == crossing.numerator
                    inside ^= (xs * crossing.denominator > crossing.numerator) & (
                        y > min(y1, y2)
                    )
            run_bounds = np.flatnonzero(
                np.diff(inside & ~on_boundary, prepend=False, append=False)
            ).tolist()
            expected += [
                (photo.photo_id, plate_no, y, start, end - 1)
                for start, end in zip(run_bounds[::2], run_bounds[1::2])
            ]
    assert_rows(ran.rows, expected)


@runs_job(plates.plate_training_samples)
def test_training_samples(ran, photos):
    annotated = [photo for photo in photos if photo.nums is not None]
    splits = {
        "train": annotated[: len(annotated) * 4 // 5],
        "val": annotated[len(annotated) * 4 // 5 :],
    }
    counts = Counter(
        "".join(text or "" for *_, text in iter_valid_quads(splits["train"]))
    )
    symbol_ids = {
        symbol: i
        for i, symbol in enumerate(
            sorted(counts, key=lambda symbol: (-counts[symbol], symbol)), 1
        )
    }
    expected = [
        (
            photo.photo_id,
            plate_no,
            is_bbox,
            split,
            np.ravel(coords).clip(0),
            text,
            [symbol_ids.get(symbol, 0) for symbol in text],
        )
        for split, split_photos in splits.items()
        for photo, plate_no, box, text in iter_valid_quads(split_photos)
        for is_bbox, coords in (
            (False, box),
            (True, [box.min(axis=0), box.max(axis=0)]),
        )
        if text is not None
    ]
    assert_rows(ran.rows, expected)
    arrays = [
        json.loads(file.read_text())
        for file in Path(ran.out, "annotations").glob("part-*")
    ]
    assert sum(map(len, arrays)) == len(photos)


@runs_job(plates.plate_reading)
def test_plate_text_decoding(ran, photos):
    def decode_text(detection):
        frame_sequences = (detection["box_frames"], detection["quad_frames"])
        valid_sequences = [
            frames
            for frames in frame_sequences
            if len(frames or []) == 16 and all(finite_vector(f, 23) for f in frames)
        ]
        labels = (
            np.sum(valid_sequences, axis=0).argmax(axis=1) if valid_sequences else []
        )
        return "".join(
            "-0123456789ABCEHKMOPTXY"[label] for label, _ in groupby(labels) if label
        )

    expected = []
    for photo in (photo for photo in photos if photo.detections is not None):
        confident_detections = [
            det
            for det in photo.detections
            if det and finite(det["score"]) and det["score"] > 0.93
        ]
        confident_detections.sort(
            key=lambda det: math.inf if det["x_min"] is None else det["x_min"]
        )
        expected.append(
            (
                photo.file_name,
                len(confident_detections),
                " ".join(map(decode_text, confident_detections)),
            )
        )
    assert_rows(ran.rows, expected)
    assert_rows(
        [line.values() for line in read_csv(f"{ran.out}/submission")],
        [row[::2] for row in expected],
    )
    boxes = [
        json.loads(line)
        for file in Path(ran.out, "boxes").glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert_rows(
        [(record["file_name"], len(record["boxes"])) for record in boxes],
        [row[:2] for row in expected],
    )


@runs_job(plates.landmark_crop_mapping, submitted_points=(2,))
def test_landmarks_match_exact_fractions(ran, photos):
    expected = []
    for photo in (
        photo for photo in photos if min(photo.width or 0, photo.height or 0) > 0
    ):
        scale = Fraction(128, min(photo.width, photo.height))
        margins = [
            (round(side * scale) - 128) // 2 for side in (photo.width, photo.height)
        ]
        for plate_no, plate in enumerate(photo.nums or []):
            for point_no, point in enumerate(plate and plate["box"] or []):
                if is_point(point):
                    crop = [
                        value * scale - margin for value, margin in zip(point, margins)
                    ]
                    restored = [
                        int((math.floor(value) + margin) / scale)
                        for value, margin in zip(crop, margins)
                    ]
                    expected.append(
                        (
                            photo.photo_id,
                            plate_no,
                            point_no,
                            *map(float, crop),
                            *restored,
                        )
                    )
    assert_rows(ran.rows, expected)
    submitted = [
        map(int, line.values()) for line in read_csv(ran.out) if line["point_2_x"]
    ]
    assert_rows(submitted, [(*row[:2], *row[5:]) for row in expected if row[2] == 2])


def test_plate_is_cropped_from_largest_connected_component(spark, tmp_path):
    pixels = np.arange(96).reshape(8, 12)
    probabilities = np.zeros((8, 12))
    probabilities[2:7, 3:10] = probabilities[0, 0] = probabilities[7, 10:] = 0.9
    probabilities[3:6, 5:7] = probabilities[2, 6] = 0.2
    masks = [probabilities.ravel().tolist(), [0.5] * 96, [1.0] * 95, None]
    regions = [
        (i, 7, i, 12, 8, pixels.ravel().tolist(), mask) for i, mask in enumerate(masks)
    ]
    spark.createDataFrame(regions, SCHEMAS["plate_regions"]).write.parquet(
        f"{tmp_path}/plate_regions.parquet"
    )
    crop = np.linspace(2, 6, 4)[:, None] * 12 + np.linspace(3, 9, 6)
    expected = [(0, 7, 0, 28, True, [3, 2, 9, 2, 9, 6, 3, 6], 6, 4, crop.ravel())]
    assert_rows(
        plates.plate_region_crops(spark, str(tmp_path)), expected, tolerance=1e-6
    )
