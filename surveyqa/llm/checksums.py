"""CRC-32C of many byte strings at once, with numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_POLYNOMIAL = np.uint32(0x82F63B78)  # Castagnoli, reflected
_MASK = 0xA282EAD8


def _start_bytes() -> bytes:
    """Four bytes that bring a checksum from 0 to its initial value, all ones."""
    state = 0xFFFFFFFF
    for _ in range(32):
        state = (state ^ int(_POLYNOMIAL)) << 1 | 1 if state >> 31 else state << 1
    return state.to_bytes(4, "little")


_START = _start_bytes()


@lru_cache(maxsize=None)
def _shift(level: int) -> np.ndarray:
    """Tables that move a checksum past ``4 * 2**level`` zero bytes, one table per byte."""
    if level:
        table = _shift(level - 1)
        return np.stack([_apply(table, row) for row in table])
    state = np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], np.uint32)
    for _ in range(32):
        state = (state >> np.uint32(1)) ^ (_POLYNOMIAL * (state & np.uint32(1)))
    return state


def _apply(table: np.ndarray, state: np.ndarray) -> np.ndarray:
    low, high = state & np.uint32(0xFFFF), state >> np.uint32(16)
    return (table[0][low & np.uint32(0xFF)] ^ table[1][low >> np.uint32(8)]
            ^ table[2][high & np.uint32(0xFF)] ^ table[3][high >> np.uint32(8)])


def masked_crc32c(strings: list[bytes]) -> np.ndarray:
    """Masked CRC-32C of each byte string.

    Strings are padded in front with zeros, which leaves the checksum of what
    follows unchanged, to a power of two; halves are then joined pairwise.
    """
    out = np.zeros(len(strings), np.uint32)
    classes: dict[int, list[int]] = {}
    for i, data in enumerate(strings):
        classes.setdefault(((len(data) + 3) // 4).bit_length(), []).append(i)
    for exponent, members in classes.items():
        padded = b"".join((_START + strings[i]).rjust(4 << exponent, b"\0") for i in members)
        state = np.frombuffer(padded, "<u4").reshape(len(members), -1)
        for level in range(exponent):
            state = _apply(_shift(level), state[:, 0::2]) ^ state[:, 1::2]
        out[members] = _apply(_shift(0), state[:, 0]) ^ np.uint32(0xFFFFFFFF)
    wide = out.astype(np.uint64)
    return ((((wide >> np.uint64(15)) | (wide << np.uint64(17))) + np.uint64(_MASK)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
