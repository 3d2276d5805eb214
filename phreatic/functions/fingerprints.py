"""Perceptual image hashes that are robust to resizing and recompression.

A hash consists of the signs of the lowest-frequency DCT coefficients of the image's luma.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_N_FREQUENCIES = 8
UNCERTAIN_BITS = 6

# Luma weights in BGR order, from ITU-R BT.601.
_LUMA_WEIGHTS = np.array([0.114, 0.587, 0.299], np.float32)


def fingerprints(image: Column) -> Column:
    """Return the candidate 63-bit hashes of an image decoded by Spark's image source, most likely first.

    Edits tend to flip the bits with the smallest coefficients, so the array contains every combination of the
    :data:`UNCERTAIN_BITS` least reliable bits. Near-duplicate images then share a hash. The array is empty for an
    image that is too uniform to identify.
    """

    def variants(heights: pa.Array, widths: pa.Array, contents: pa.Array) -> pa.Array:
        images = zip(contents, heights.to_pylist(), widths.to_pylist())
        pixel_arrays = (
            np.frombuffer(data.as_buffer(), np.uint8).reshape(*size, -1)
            for data, *size in images
        )
        return pa.array(
            list(map(_compute_hash_variants, pixel_arrays)), pa.list_(pa.int64())
        )

    return F.arrow_udf(variants, "array<bigint>")(
        image["height"], image["width"], image["data"]
    )


def _compute_hash_variants(pixels: np.ndarray) -> list[int]:
    height, width, n_channels = pixels.shape
    luma = (
        pixels[:, :, 0]
        if n_channels == 1
        else np.einsum("yxc,c->yx", pixels[:, :, :3], _LUMA_WEIGHTS)
    )
    coefficients = (_dct_basis(height) @ luma @ _dct_basis(width).T).ravel()[1:]
    magnitudes = np.abs(coefficients)
    if np.median(magnitudes) <= 1e-6:
        return []
    hashes = [sum(1 << int(bit) for bit in np.flatnonzero(coefficients > 0))]
    for bit in np.argsort(magnitudes, kind="stable")[:UNCERTAIN_BITS]:
        hashes += [variant ^ (1 << int(bit)) for variant in hashes]
    return hashes


def _dct_basis(n_pixels: int) -> np.ndarray:
    """Return the low-frequency DCT basis for one axis, integrated over each pixel to be resolution-independent."""
    edges = np.linspace(0, 1, n_pixels + 1)
    return np.diff(edges * np.sinc(np.outer(np.arange(_N_FREQUENCIES), edges)))
