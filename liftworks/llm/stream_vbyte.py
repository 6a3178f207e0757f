"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): stores 32-bit integers in one to four bytes each.

Each control byte holds the lengths of four integers, two bits each, with the first in the lowest bits.
The little-endian data bytes are stored in a separate stream. Because lengths are not interleaved with
the data, one table lookup per control byte locates all data bytes, so decoding is fully vectorized.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.arange(0, 8, 2)
# For each control byte, a mask of which of its four integers' 16 bytes are stored.
_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def control_size(count: int) -> int:
    """The number of control bytes for `count` numbers."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The control bytes and the data bytes. Zeros fill up the last group of four."""
    groups = np.zeros((control_size(len(values)), 4), "<u4")
    groups.ravel()[: len(values)] = values
    length_codes = (
        (groups > 0xFF).view(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    )
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    return control, groups.view(np.uint8).take(_data_byte_positions(control))


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first `count` integers. Raise `ValueError` if the stream lengths are inconsistent."""
    positions = _data_byte_positions(control)
    if len(control) != control_size(count) or len(positions) != len(data):
        raise ValueError("the control bytes do not describe the data")
    values = np.zeros(4 * len(control), "<u4")
    values.view(np.uint8)[positions] = data
    return values[:count]


def _data_byte_positions(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_BYTE_MASKS.take(control, axis=0))
