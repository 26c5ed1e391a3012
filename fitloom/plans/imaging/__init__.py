"""Image processing pipelines for medical scans and photos."""

from fitloom.plans.imaging.folders import (
    decode_image_folder,
    encoded_file_decoding,
    list_image_folder,
)
from fitloom.plans.imaging.large_scans import resample_scan_files, scan_resample_tiles
from fitloom.plans.imaging.photos import (
    paired_photo_split,
    photo_augment,
    photo_denoise,
    photo_mask_overlay,
    photo_normalize,
    photo_resize_rotate,
)
from fitloom.plans.imaging.scans import (
    scan_augment,
    scan_case_prepare,
    scan_flip_crop_pad,
    scan_foreground_patches,
    scan_gamma,
    scan_resample,
)
from fitloom.plans.imaging.segmentation import (
    segmentation_advantage,
    segmentation_ensemble,
    segmentation_hausdorff,
    segmentation_losses,
    segmentation_overlap,
)
from fitloom.plans.imaging.training import photo_training_samples

__all__ = [
    "decode_image_folder",
    "encoded_file_decoding",
    "list_image_folder",
    "paired_photo_split",
    "photo_augment",
    "photo_denoise",
    "photo_mask_overlay",
    "photo_normalize",
    "photo_resize_rotate",
    "photo_training_samples",
    "resample_scan_files",
    "scan_augment",
    "scan_case_prepare",
    "scan_flip_crop_pad",
    "scan_foreground_patches",
    "scan_gamma",
    "scan_resample",
    "scan_resample_tiles",
    "segmentation_advantage",
    "segmentation_ensemble",
    "segmentation_hausdorff",
    "segmentation_losses",
    "segmentation_overlap",
]
