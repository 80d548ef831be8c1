"""Shingling, circulant MinHash signatures, and exact Jaccard comparison within a block."""

from collections.abc import Iterator, Sequence

import numpy as np

from riskloom.llm.texts import ODD_MULTIPLIER, Texts, Words, window_hashes

# Odd multipliers. Odd multiplication and xorshift are both bijective on 32-bit integers, so each
# triple defines a permutation without a lookup table.
FIRST_PERMUTATION = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
SECOND_PERMUTATION = np.array([0xED5AD4BB, 0xAC4C1B51, 0x31848BAB], np.uint32)

SHINGLES_PER_STEP = 256


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``size`` lowercased words as sorted 64-bit hashes.

    A text with fewer words yields one shingle, and a text with no words yields none.
    """
    words = Words(texts.lower())
    windows = window_hashes(words.hashes(), words.remaining(), size)
    counts = np.maximum(words.counts - size + 1, np.minimum(words.counts, 1))
    sorted_hashes = [
        np.sort(windows[start : start + n]) for start, n in zip(words.bounds, counts)
    ]
    return [
        np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        for hashes in sorted_hashes
    ]


def minhash_signature(shingles: np.ndarray, length: int) -> np.ndarray:
    """Compute a C-MinHash signature (Li and Li, 2021) of ``length`` values from two permutations.

    The first permutation scatters the shingles over the 32-bit range. Element ``k`` is the minimum
    of the second permutation over those values after a circular shift by ``k``.
    """
    positions = permute(
        (shingles >> np.uint64(32)).astype(np.uint32), FIRST_PERMUTATION
    )
    shifts = np.arange(1, length + 1, dtype=np.uint32)
    signature = np.full(length, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(positions), SHINGLES_PER_STEP):
        shifted = positions[start : start + SHINGLES_PER_STEP, None] - shifts
        np.minimum(
            signature, permute(shifted, SECOND_PERMUTATION).min(axis=0), out=signature
        )
    return signature


def permute(values: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Apply the permutation defined by ``multipliers`` in place."""
    values *= multipliers[0]
    for multiplier in multipliers[1:]:
        values ^= values >> 15
        values *= multiplier
    return values


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH bucket key per signature and band, hashed from the band's index and values."""
    keys = np.tile(
        np.arange(1, n_bands + 1, dtype=np.uint64) << np.uint64(32),
        (len(signatures), 1),
    )
    for values in signatures.reshape(len(signatures), n_bands, -1).transpose(2, 0, 1):
        keys = (keys ^ values) * ODD_MULTIPLIER
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def spanning_links(
    sets: Sequence[np.ndarray], threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(index, root)`` pairs linking sets to the first set of their connected component.

    Two sets are adjacent if their exact Jaccard similarity is at least ``threshold_pct`` percent.
    The search compares one set at a time with all unvisited sets, so the work shrinks as duplicates
    are found. Sets with too little overlap with the union of all others are pruned up front.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[codes] > 1
    codes = codes[is_shared]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    n_shared = np.bincount(set_ids, minlength=len(sets))
    shared_codes = np.split(codes, n_shared.cumsum())
    unvisited = 100 * n_shared >= threshold_pct * sizes
    min_size = sizes.min(where=unvisited, initial=sizes.max())
    unvisited &= 100 * n_shared >= threshold_pct * (sizes + min_size - n_shared)
    in_current = np.zeros(len(counts), bool)
    while unvisited.any():
        root = int(unvisited.argmax())
        frontier, discovered = [], [root]
        while discovered or frontier:
            if discovered:
                unvisited[discovered] = False
                frontier += discovered
                codes = codes[unvisited[set_ids]]
                set_ids = set_ids[unvisited[set_ids]]
            if not len(codes):
                return
            current = frontier.pop()
            in_current[shared_codes[current]] = True
            overlap = np.bincount(set_ids[in_current[codes]], minlength=len(sets))
            in_current[shared_codes[current]] = False
            is_similar = 100 * overlap >= threshold_pct * (
                sizes + sizes[current] - overlap
            )
            discovered = np.flatnonzero(is_similar).tolist()
            yield from ((neighbour, root) for neighbour in discovered)
