"""Minimal perfect hash over the keys of one file, with a fingerprint for each.

Keys are hashed into a row of bits; a bit that exactly one key hits is that key's place. The keys that collided
go on to the next, smaller row, until none is left. The number of set bits before a key's bit is then its
slot: n distinct keys fill the slots 0 to n - 1. A key that isn't in the index also reaches some slot, or no
bit at all; the stored fingerprint tells it apart, and the caller compares the key itself where it is at hand.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Bits for each key that is still without a place, at every level.
ROOM = 2
WORD = 64


class KeyIndex(NamedTuple):
    """``sizes``: bits of each level; ``bits``: all levels end to end, in 64-bit words; ``ranks``: set bits before
    each word; ``prints``: the fingerprint of the key in each slot."""

    sizes: np.ndarray
    bits: np.ndarray
    ranks: np.ndarray
    prints: np.ndarray


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-spread 64-bit hash of each key, another one for each seed."""
    h = keys.astype(np.int64).view(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(31))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


def build(keys: np.ndarray) -> tuple[KeyIndex, np.ndarray]:
    """The index of distinct ``keys``, and the slot of each."""
    sizes, levels, left = [], [], np.asarray(keys, np.int64)
    while len(left):
        size = -(-ROOM * len(left) // WORD) * WORD
        places = mixed(left, len(sizes)) % np.uint64(size)
        hits = np.bincount(places.astype(np.int64), minlength=size)
        sizes.append(size)
        levels.append(hits == 1)
        left = left[hits[places.astype(np.int64)] > 1]
    flags = np.concatenate(levels) if levels else np.zeros(0, bool)
    words = np.packbits(flags, bitorder="little").view(np.uint64)
    ranks = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))[:-1]
    index = KeyIndex(np.array(sizes, np.int64), words, ranks, np.zeros(len(keys), np.uint32))
    slots = slots_of(index, keys)
    index.prints[slots] = fingerprints(np.asarray(keys, np.int64))
    return index, slots


def slots_of(index: KeyIndex, keys: np.ndarray) -> np.ndarray:
    """Slot of each key, or -1 if it can't be in the index. Takes the same few steps for any number of keys held."""
    keys = np.asarray(keys, np.int64)
    slots, left, begin = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, size in enumerate(index.sizes.tolist()):
        places = begin + (mixed(keys[left], level) % np.uint64(size)).astype(np.int64)
        word, bit = index.bits[places // WORD], (places % WORD).astype(np.uint64)
        found = (word >> bit) & np.uint64(1) == 1
        below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        slots[left[found]] = (index.ranks[places // WORD] + below)[found]
        left, begin = left[~found], begin + size
    return slots


def find(index: KeyIndex, keys: np.ndarray) -> np.ndarray:
    """Slot of each key whose fingerprint is stored there, -1 for the others."""
    slots = slots_of(index, keys)
    known = slots >= 0
    known[known] = index.prints[slots[known]] == fingerprints(np.asarray(keys, np.int64)[known])
    return np.where(known, slots, -1)
