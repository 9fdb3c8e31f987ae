"""Elias-Fano encoding of a non-decreasing sequence, with random access by rank.

Each value's low bits are stored verbatim. Its high part sets one bit in a bit vector, at index
high part + rank. For n values up to u, this takes at most 2 + ceil(log2(u / n)) bits per value,
which is within one bit of the information-theoretic minimum.
"""

import struct
from dataclasses import dataclass

import numpy as np

# Store the position of every 256th set bit, which costs 1/8 bit per value.
SAMPLE_RATE = 256

# Header fields: value count, size of the high bit vector in bytes, and low bits per value.
_HEADER = struct.Struct("<IIB")
_MAX_VALUES = 1 << 30


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. `high` and `low` are packed bits; `samples` speed up `select`."""

    count: int
    low_bits: int
    samples: np.ndarray
    high: np.ndarray
    low: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of non-negative integers."""
        values = np.asarray(values, np.int64)
        if not 0 < len(values) <= _MAX_VALUES or (np.diff(values, prepend=0) < 0).any():
            raise ValueError(
                f"Need 1 to {_MAX_VALUES} values that ascend from 0 or more"
            )
        low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        low = (values[:, None] >> np.arange(low_bits) & 1).astype(bool)
        set_bits = (values >> low_bits) + np.arange(len(values))
        high = np.zeros(set_bits[-1] + 1, bool)
        high[set_bits] = True
        packed = (np.packbits(bits, bitorder="little") for bits in (high, low))
        return cls(
            len(values), low_bits, set_bits[::SAMPLE_RATE].astype("<u4"), *packed
        )

    def select(self, rank: int, count: int = 1) -> np.ndarray:
        """Decode `count` values starting at `rank`, reading only the bits between two samples."""
        if rank < 0 or count < 1 or rank + count > self.count:
            raise IndexError(f"No {count} values at rank {rank} of {self.count}")
        start_sample, skip = divmod(rank, SAMPLE_RATE)
        end_sample = (rank + count - 1) // SAMPLE_RATE + 1
        start = int(self.samples[start_sample])
        end = (
            int(self.samples[end_sample])
            if end_sample < len(self.samples)
            else 8 * len(self.high)
        )
        set_bits = (
            start
            + np.flatnonzero(_unpack_bits(self.high, start, end))[skip : skip + count]
        )
        low = _unpack_bits(
            self.low, rank * self.low_bits, (rank + count) * self.low_bits
        )
        low = low.reshape(count, self.low_bits) @ (1 << np.arange(self.low_bits))
        return (set_bits - np.arange(rank, rank + count)) << self.low_bits | low

    def to_bytes(self) -> bytes:
        """Serialize the header, samples, high bits and low bits, in that order."""
        header = _HEADER.pack(self.count, len(self.high), self.low_bits)
        return b"".join(
            [header, self.samples.tobytes(), self.high.tobytes(), self.low.tobytes()]
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "EliasFano":
        """Deserialize the output of `to_bytes`. Values are decoded lazily by `select`."""
        count, high_bytes, low_bits = _HEADER.unpack_from(content)
        samples = np.frombuffer(content, "<u4", -(-count // SAMPLE_RATE), _HEADER.size)
        bits = np.frombuffer(content, np.uint8, offset=_HEADER.size + samples.nbytes)
        return cls(count, low_bits, samples, bits[:high_bytes], bits[high_bytes:])


def _unpack_bits(packed: np.ndarray, start: int, end: int) -> np.ndarray:
    bits = np.unpackbits(packed[start // 8 : -(-end // 8)], bitorder="little")
    return bits[start % 8 :][: end - start]
