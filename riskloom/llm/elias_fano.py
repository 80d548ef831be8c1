"""Elias-Fano encoding of sorted integers, with vectorized access and search on the encoded data.

The low bits of each value are packed contiguously. The high bits are unary-coded: value ``i`` sets
bit ``high + i`` of a second array. Each value takes about log2(mean gap) + 2 bits.
"""

import numpy as np

HEADER_WORDS = 4

# Select lookup table: the positions of the first, second, ... set bit in each byte value.
SET_BITS = np.array(
    [np.argsort(~byte >> np.arange(8) & 1, kind="stable") for byte in range(256)]
)


def encode(values: np.ndarray) -> np.ndarray:
    """Encode a non-empty, non-decreasing array of integers >= 0 as 64-bit ``EliasFano`` words."""
    count = len(values)
    width = max((int(values[-1]) // count).bit_length() - 1, 0)
    low = np.zeros(count * width // 64 + 2, np.uint64)
    low_bits = (values & (1 << width) - 1).astype(np.uint64)
    bit_offsets = np.arange(count) * width
    word_index = bit_offsets >> 6
    shift = (bit_offsets & 63).astype(np.uint64)
    starts = np.flatnonzero(np.diff(word_index, prepend=-1))
    low[word_index[starts]] = np.bitwise_or.reduceat(low_bits << shift, starts)
    low[word_index[starts] + 1] |= np.bitwise_or.reduceat(
        low_bits >> 1 >> 63 - shift, starts
    )

    set_positions = (values >> width) + np.arange(count)
    bits = np.zeros((set_positions[-1] + 1) // 64 * 64 + 64, bool)
    bits[set_positions] = True
    high = np.packbits(bits, bitorder="little").view(np.uint64)
    return np.concatenate(
        [np.array([count, width, len(low), len(high)], np.uint64), low, high]
    )


class EliasFano:
    """Zero-copy view of the sequence encoded at the start of ``words`` (may be memory-mapped)."""

    def __init__(self, words: np.ndarray):
        self.count, self.width, n_low, n_high = map(int, words[:HEADER_WORDS])
        self.n_words = HEADER_WORDS + n_low + n_high
        self.low = words[HEADER_WORDS : HEADER_WORDS + n_low]
        self.high = words[HEADER_WORDS + n_low : self.n_words]
        self.ones_before = np.append(
            0, np.bitwise_count(self.high).cumsum(dtype=np.int64)
        )
        self.zeros_before = 64 * np.arange(n_high + 1) - self.ones_before

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._select(
            indices, ones=True
        ) - indices << self.width | self._low_bits(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        n_buckets = int(self.zeros_before[-1])
        out_of_range = targets >> self.width >= n_buckets
        bucket = np.minimum(targets >> self.width, n_buckets - 1)
        target_low_bits = np.where(
            out_of_range, 1 << self.width, targets & (1 << self.width) - 1
        )
        bucket_end = self._select(bucket, ones=False) - bucket
        left = (self._select(np.maximum(bucket - 1, 0), ones=False) - bucket + 1) * (
            bucket > 0
        )
        right = bucket_end.copy()
        active = np.flatnonzero(left < right)
        while len(active):
            lo, hi = left[active], right[active]
            mid = lo + hi >> 1
            is_below = self._low_bits(mid) < target_low_bits[active]
            left[active] = lo = np.where(is_below, mid + 1, lo)
            right[active] = hi = np.where(is_below, hi, mid)
            active = active[lo < hi]
        return left, (left < bucket_end) & (self._low_bits(left) == target_low_bits)

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        word_index = bit_offsets >> 6
        shift = (bit_offsets & 63).astype(np.uint64)
        bits = (
            self.low[word_index] >> shift | self.low[word_index + 1] << 1 << 63 - shift
        )
        return bits.view(np.int64) & (1 << self.width) - 1

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position in the high bits of the 1 (or 0, if not ``ones``) with each rank."""
        cumulative_counts = self.ones_before if ones else self.zeros_before
        word_index = np.searchsorted(cumulative_counts, ranks, side="right") - 1
        bits = self.high[word_index] if ones else ~self.high[word_index]
        remaining = (ranks - cumulative_counts[word_index]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            lower_count = np.bitwise_count(bits & (1 << half_width) - 1)
            in_upper_half = remaining >= lower_count
            shift = in_upper_half * np.uint8(half_width)
            remaining -= lower_count * in_upper_half
            bit_offsets += shift
            bits >>= shift
        return (
            64 * word_index + bit_offsets + SET_BITS[bits.astype(np.uint8), remaining]
        )
