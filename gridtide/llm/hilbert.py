"""Hilbert curve indexing. The curve visits every grid cell, and consecutive indices map to adjacent cells."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of ``coordinates`` (Skilling 2004).

    Each coordinate must be less than ``2 ** bits``, and a row may use at most 63 bits in total.
    """
    axes = np.array(coordinates, np.int64).T.copy()
    bit_masks = [1 << bit for bit in range(bits - 1, 0, -1)]
    for mask in bit_masks:
        for axis in axes:
            is_set = (axis & mask) != 0
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & (mask - 1))
            axis ^= swap_bits
            axes[0] ^= np.where(is_set, mask - 1, swap_bits)
    gray_code = np.zeros(len(coordinates), np.int64)
    for mask in (*bit_masks, 1):
        for axis in axes:
            gray_code = gray_code << 1 | ((axis & mask) != 0)
    for shift in (1, 2, 4, 8, 16, 32):
        gray_code ^= gray_code >> shift
    return gray_code
