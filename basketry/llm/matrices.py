"""Gather, sum and scatter operations for short weight rows, where numpy's generic routines have more per-row overhead."""

import math
from itertools import pairwise

import numpy as np

CACHE_LINE_BYTES = 64


def tiles(n: int, size: int) -> list[slice]:
    """Split `n` items into consecutive slices of at most `size` items."""
    return [slice(start, min(start + size, n)) for start in range(0, n, size)]


def aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a cache-line-aligned array of zeros, so that a row of 16 floats occupies one line instead of two."""
    n_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.zeros(n_bytes + CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % CACHE_LINE_BYTES)


def put_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Set `matrix[rows] = values`, copying each row as a single element."""
    row_dtype = np.dtype((np.void, matrix.itemsize * matrix.shape[1]))
    matrix.view(row_dtype)[:, 0][rows] = values.astype(matrix.dtype, copy=False).view(
        row_dtype
    )[:, 0]


def scale_rows(
    factors: np.ndarray, matrix: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    return np.einsum("r,rw->rw", factors, matrix, out=out)


def find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal keys. For 2-D keys, indices are flat and runs never span rows."""
    is_boundary = np.ones(keys.size + 1, bool)
    is_boundary[1:-1] = keys.ravel()[1:] != keys.ravel()[:-1]
    is_boundary[:: keys.shape[-1] or 1] = True
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:] - bounds[:-1]


def gather_windows(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Gather `size` consecutive rows from each start index, copying each window as a single element."""
    row_bytes = values[:1].nbytes
    windows = np.ndarray(
        len(values) - size + 1,
        (np.void, size * row_bytes),
        values,
        strides=(row_bytes,),
    )
    return (
        windows[starts].view(values.dtype).reshape(len(starts), size, *values.shape[1:])
    )


def weighted_run_sums(
    keys: np.ndarray, factors: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key, length and sum of `factors[..., i] * vectors[i]` for each run of equal `keys[..., i]`.

    Runs are padded to powers of four so that each size needs one batched matmul. Results are ordered by padded size.
    """
    starts, lengths = find_runs(keys)
    powers = (np.frexp((lengths - 1).astype(np.float32))[1].astype(np.uint8) + 1) >> 1
    order = np.argsort(powers, kind="stable")
    bucket_counts = np.bincount(powers, minlength=1)
    starts = starts[order]
    lengths = lengths[order]
    max_size = 4 ** (len(bucket_counts) - 1)
    vector_starts = starts - starts // len(vectors) * len(vectors)
    sums = np.empty((len(starts), vectors.shape[1]), vectors.dtype)
    factors = np.append(factors, np.zeros(max_size, factors.dtype))
    vectors = np.concatenate(
        [vectors, np.zeros((max_size, vectors.shape[1]), vectors.dtype)]
    )
    singletons = slice(bucket_counts[0])
    scale_rows(
        factors[starts[singletons]],
        vectors.take(vector_starts[singletons], axis=0),
        out=sums[singletons],
    )
    for power, bounds in enumerate(pairwise(bucket_counts.cumsum().tolist()), start=1):
        bucket, size = slice(*bounds), 4**power
        padded = gather_windows(factors, starts[bucket], size)
        padded *= np.arange(size) < lengths[bucket, None]
        np.matmul(
            padded[:, None],
            gather_windows(vectors, vector_starts[bucket], size),
            out=sums[bucket, None],
        )
    return keys.take(starts), lengths, sums
