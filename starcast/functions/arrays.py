"""NumPy helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from starcast.session import pickle_module_by_value

pickle_module_by_value(__name__)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run of rows that are equal in all the integer keys."""
    starts = np.flatnonzero(
        np.any([np.diff(key, prepend=key[:1] - 1) != 0 for key in keys], axis=0)
    )
    return starts, np.diff(starts, append=len(keys[0]))


def compress_arrays(arrays: Sequence[np.ndarray]) -> bytes:
    """Arrays of 64-bit numbers, end to end. Bytes of equal significance are put together, as most of them are alike."""
    rows = np.concatenate([array.view(np.uint8) for array in arrays]).reshape(-1, 8)
    return pa.compress(rows.T.tobytes(), "zstd", asbytes=True)


def decompress_arrays(content: bytes, n_numbers: int) -> np.ndarray:
    """All numbers that were `compressed`, viewed as integers."""
    planes = np.frombuffer(
        pa.decompress(content, 8 * n_numbers, "zstd"), np.uint8
    ).reshape(8, -1)
    return planes.T.flatten().view(np.int64)
