import gc
import weakref

import numpy as np

from fitloom.operators.images.resampling import sample


def test_interpolation_releases_arrays_without_garbage_collection():
    positions = np.full((3, 10), 0.5)
    positions_ref = weakref.ref(positions)
    gc.disable()
    try:
        assert (sample(np.ones((2, 2, 2)), positions, nearest=False) == 1).all()
        del positions
        assert positions_ref() is None
    finally:
        gc.enable()
