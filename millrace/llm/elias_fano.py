"""Elias-Fano encoding, which stores n sorted integers below u in about ``2 + log2(u / n)`` bits each.

The low bits of each value are stored verbatim. Its high part h sets bit ``h + i`` of a bit vector, where i is the
value's index, so selecting the i-th set bit recovers h. A rank directory with one entry per 512 bits speeds up select.
"""

import struct

import numpy as np

from millrace.llm.arrays import counts_to_offsets

_HEADER = struct.Struct(
    "<IIB"
)  # value count, bit vector block count, low bits per value
_BLOCK_BITS = 512


def encode_elias_fano(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing sequence of unsigned 64-bit integers."""
    width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    bit_positions = (values >> width).astype(np.int64) + np.arange(len(values))
    high_bits = np.zeros((bit_positions[-1] // _BLOCK_BITS + 1, _BLOCK_BITS), bool)
    high_bits.flat[bit_positions] = True
    directory = counts_to_offsets(high_bits.sum(axis=1))[:-1].astype("<u4")
    low_bits = np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )[:, :width]
    header = _HEADER.pack(len(values), len(high_bits), width)
    return (
        header
        + directory.tobytes()
        + np.packbits(high_bits).tobytes()
        + np.packbits(low_bits).tobytes()
    )


class EliasFanoSequence:
    """Random access to an Elias-Fano encoded sequence without decoding it in full."""

    def __init__(self, encoded: bytes):
        self.count, n_blocks, self._width = _HEADER.unpack_from(encoded)
        self._directory = np.frombuffer(encoded, "<u4", n_blocks, _HEADER.size)
        bits = np.frombuffer(
            encoded, np.uint8, offset=_HEADER.size + self._directory.nbytes
        )
        self._highs = bits[: n_blocks * _BLOCK_BITS // 8].reshape(n_blocks, -1)
        self._lows = bits[self._highs.size :]

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at the given indices."""
        blocks = np.searchsorted(self._directory, indices, side="right") - 1
        local_ranks = np.unpackbits(self._highs[blocks], axis=1).cumsum(
            axis=1, dtype=np.int16
        )
        bit_positions = blocks * _BLOCK_BITS + (
            local_ranks <= (indices - self._directory[blocks])[:, None]
        ).sum(axis=1)
        values = (bit_positions - indices).astype(np.uint64) << self._width
        for bit in range(self._width):
            bit_offsets = indices * self._width + bit
            values |= (
                self._lows[bit_offsets // 8] >> (7 - bit_offsets % 8) & 1
            ).astype(np.uint64) << bit
        return values
