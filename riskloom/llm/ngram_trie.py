"""Elias-Fano trie storing one shard of an n-gram model (Pibiri and Venturini, 2017).

Level ``k`` has one node per k-gram, sorted by word ids. Its pointers give the offset of the first
child of each node in the previous level. Word ids are stored relative to their context: each is
added to the last value before its sibling range, making the level one monotonic sequence. Each
node stores one byte for its discounted probability and, except in the last level, one for its
back-off weight.
"""

import mmap
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from riskloom.llm.elias_fano import EliasFano, encode

# Sentinels: a word id that appears in no n-gram, and the quantised value of a missing probability.
NO_WORD = ABSENT = 0

# Quantisation levels are evenly spaced in sqrt(-log10(p)), so precision is highest near 1.
MIN_LOG10 = -16
QUANTISATION_SCALE = 254 / np.sqrt(-MIN_LOG10)
PROBABILITIES = np.append(0.0, 10 ** -((np.arange(255) / QUANTISATION_SCALE) ** 2))
BACKOFFS = np.append(1.0, PROBABILITIES[1:])


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Return the index of each value's nearest ``PROBABILITIES`` entry. Only 0 gives ``ABSENT``."""
    log_probs = np.log10(probabilities.clip(10.0**MIN_LOG10, 1))
    return (1 + np.rint(np.sqrt(-log_probs) * QUANTISATION_SCALE)).astype(np.uint8) * (
        probabilities > 0
    )


class RawTrieLevel(NamedTuple):
    """An unencoded trie level holding each node's parent index, word id and count."""

    parents: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def count_prefixes(
    grams: Sequence[np.ndarray], counts: np.ndarray
) -> list[RawTrieLevel]:
    """Aggregate sorted n-grams into trie levels with a count for each prefix.

    ``grams`` has one column per word position, and an n-gram ends at its first ``NO_WORD``.
    """
    levels, rows = [], np.flatnonzero(counts)
    nodes = np.zeros(len(rows), np.int64)
    for column in grams:
        has_word = column[rows] != NO_WORD
        rows, parents = rows[has_word], nodes[has_word]
        words = column[rows]
        is_new = (np.diff(parents, prepend=-1) | np.diff(words, prepend=-1)) != 0
        nodes = is_new.cumsum() - 1
        starts = np.flatnonzero(is_new)
        levels.append(
            RawTrieLevel(
                parents[starts], words[starts], np.add.reduceat(counts[rows], starts)
            )
        )
    return levels


def serialize_trie(
    levels: Sequence[RawTrieLevel],
    probabilities: Sequence[np.ndarray],
    backoffs: Sequence[np.ndarray],
) -> bytes:
    """Serialize a trie to its binary file format. The last level has no back-off weights."""
    sections, n_contexts = [np.array([len(levels)], np.uint64)], 1
    for depth, (parents, words, _) in enumerate(levels):
        pointers = np.append(0, np.bincount(parents, minlength=n_contexts).cumsum())
        gaps = np.where(np.diff(parents, prepend=-1), words, np.diff(words, prepend=0))
        sections += [encode(pointers), encode(np.append(0, gaps.cumsum()))]
        for values in (probabilities[depth], *backoffs[depth : depth + 1]):
            sections.append(
                np.pad(quantise(values), (0, -len(values) % 8)).view(np.uint64)
            )
        n_contexts = len(words)
    return b"".join(section.tobytes() for section in sections)


class Trie:
    """A view of a serialized trie, backed by an array of 64-bit words."""

    def __init__(self, buffer: np.ndarray):
        order, remaining = int(buffer[0]), buffer[1:]
        self.levels = []
        for depth in range(order):
            pointers = EliasFano(remaining)
            words = EliasFano(remaining[pointers.n_words :])
            remaining = remaining[pointers.n_words + words.n_words :]
            n_sections = 1 + (depth < order - 1)
            section_size = (len(words) + 6) // 8
            values = (
                remaining[: n_sections * section_size]
                .view(np.uint8)
                .reshape(n_sections, 8 * section_size)
            )
            self.levels.append((pointers, words, values))
            remaining = remaining[n_sections * section_size :]

    def look_up(self, grams: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the quantised probability and back-off weight at each level of each n-gram's path.

        Adjacent n-grams with a common prefix share its lookup, so sorted input is fastest.
        """
        results, n_rows = [], len(grams[0])
        run_ids = np.zeros(n_rows, np.int64)
        contexts = np.zeros(1, np.int64)
        for column, (pointers, words, values) in zip(grams, self.levels, strict=True):
            matched = np.flatnonzero(contexts >= 0)
            base, end = np.zeros((2, len(contexts)), np.int64)
            base[matched] = words[pointers[contexts[matched]]]
            end[matched] = pointers[contexts[matched] + 1]

            is_new = (np.diff(run_ids, prepend=-1) | np.diff(column, prepend=-1)) != 0
            context, word = run_ids[is_new], column[is_new]
            active = np.flatnonzero((contexts[context] >= 0) & (word != NO_WORD))
            position, is_equal = words.successor(base[context[active]] + word[active])
            is_child = is_equal & (position <= end[context[active]])
            contexts = np.full(len(word), -1)
            run_ids = is_new.cumsum() - 1
            contexts[active[is_child]] = position[is_child] - 1
            for node_values in values:
                run_values = np.full(len(word), ABSENT, np.uint8)
                run_values[active[is_child]] = node_values[position[is_child] - 1]
                results.append(run_values[run_ids])
        return results


def mmap_trie(serialized: bytes) -> Trie:
    """Load a trie as read-only views of an anonymous memory map, which requires no disk space."""
    buffer = mmap.mmap(-1, len(serialized))
    buffer.write(serialized)
    return Trie(np.frombuffer(memoryview(buffer).toreadonly(), np.uint64))
