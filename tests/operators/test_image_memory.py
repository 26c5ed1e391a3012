import numpy as np
import pyarrow as pa

from fitloom.arrow import MAX_BATCH_BYTES
from fitloom.operators.images.volumes import transform_image_batch, to_image_array


def test_enlarged_volumes_are_emitted_in_size_bounded_batches():
    images = to_image_array([np.full((1, 1, 1), float(i)) for i in range(40)]).take(
        [None, *range(40)]
    )
    params = pa.array([{"side": 50}] * 41)
    batches = list(
        transform_image_batch(
            lambda volume, side: np.tile(volume, (side,) * 3), images, params
        )
    )
    assert (
        len(batches) > 3
        and max(batch.nbytes for batch in batches) < 1.5 * MAX_BATCH_BYTES
    )
    first_voxels = [
        image["voxels"][0].as_py() if image.is_valid else None
        for batch in batches
        for image in batch
    ]
    assert first_voxels == [None, *range(40)]
