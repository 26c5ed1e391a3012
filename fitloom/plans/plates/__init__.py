"""Number plate detection and recognition jobs for car photos."""

from fitloom.plans.plates.annotations import (
    build_reader_samples,
    landmark_crop_mapping,
    plate_geometry,
    plate_masks,
    plate_training_samples,
)
from fitloom.plans.plates.outlines import plate_region_crops
from fitloom.plans.plates.reading import plate_reading

__all__ = [
    "build_reader_samples",
    "landmark_crop_mapping",
    "plate_geometry",
    "plate_masks",
    "plate_reading",
    "plate_region_crops",
    "plate_training_samples",
]
