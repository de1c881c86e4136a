"""Hilbert curve sort keys in any number of dimensions (Skilling, 2004)."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Encode rows of grid coordinates below `2**bits` (at most 256) as byte keys that sort in Hilbert curve order."""
    axes = np.array(coordinates.T, np.uint8)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = np.uint8((1 << level) - 1)
        for axis in axes:
            is_bit_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_bits_mask * (1 - is_bit_set)
            axes[0] ^= swap_mask | low_bits_mask * is_bit_set
            axis ^= swap_mask
    gray_code = np.concatenate([axes >> level & 1 for level in reversed(range(bits))]).T
    return np.packbits(np.bitwise_xor.accumulate(gray_code, axis=1), axis=1)
