"""Find repeated windows of a fixed length in sequences too large to index position by position.

A *window* is ``length`` consecutive units (bytes or word hashes) of one document. Every window
contains one *anchor*: the position of its smallest hashed gram of ``gram`` units. Equal windows
have equal anchors at equal offsets, so it is enough to index one entry per anchor, together
with the run of neighbouring windows that share it: a sparse suffix array whose entries are
sorted by the text that starts at the anchor. About one position in ``(length - gram) / 2`` is
kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

#: Odd 64-bit constants of the multiplicative hash.
FACTOR_A = np.uint64(0x9E3779B97F4A7C15)
FACTOR_B = np.uint64(0xD6E8FEB86659FD93)
#: Units looked at together; positions within a block fit in POSITION_BITS.
POSITION_BITS = 21
BLOCK_UNITS = 1 << 16
POSITION = np.uint64((1 << POSITION_BITS) - 1)


class Runs(NamedTuple):
    """One row per anchor: ``count`` windows from ``start`` on, in document ``doc``."""

    key: np.ndarray  # hash of the gram at the anchor
    text: np.ndarray  # hash of all units that the run's windows cover
    doc: np.ndarray
    start: np.ndarray
    count: np.ndarray

    def take(self, rows) -> Runs:
        return Runs(*(column[rows] for column in self))


#: Bits of the key that are kept. The key only brings together what may be equal, and the text's
#: hash covers the anchor too; the zeros take no room once compressed.
KEY_BITS = ~np.uint64(0xFFFF)
#: Bits of a second hash by which single windows are compared besides their key's 64.
MORE_BITS = np.uint64(0xFFFF)
#: Types of the columns of Runs.
RUN_TYPES = (np.uint64, np.uint64, np.int64, np.int64, np.int32)


def no_runs() -> Runs:
    return Runs(*(np.empty(0, t) for t in RUN_TYPES))


def join_runs(parts: list[Runs]) -> Runs:
    return Runs(*(np.concatenate(columns) for columns in zip(*parts, strict=True))) if parts else no_runs()


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = x ^ (x >> np.uint64(32))
    x *= FACTOR_A
    x ^= x >> np.uint64(29)
    x *= FACTOR_B
    x ^= x >> np.uint64(32)
    return x


def follow(acc: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """Hash of a sequence that goes on with ``unit``."""
    acc = acc ^ (acc >> np.uint64(31))
    acc *= FACTOR_B
    acc += unit
    return acc


class WindowShape(NamedTuple):
    """``length`` units a window, ``gram`` units a gram; a unit hash covers ``stride`` units."""

    length: int
    gram: int
    stride: int = 1

    def gram_hashes(self, units: np.ndarray) -> np.ndarray:
        """Hash of the gram that starts at each position."""
        n = len(units) - self.gram + self.stride
        acc = units[:n]
        for at in range(self.stride, self.gram, self.stride):
            acc = follow(acc, units[at : at + n])
        return scramble(acc)

    def window_hashes(self, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash of the window at each of ``starts``, from grams that cover it."""
        acc = grams[starts]
        for at in [*range(self.gram, self.length - self.gram, self.gram), self.length - self.gram]:
            acc = follow(acc, grams[starts + at])
        return scramble(acc)

    def anchors(self, grams: np.ndarray) -> np.ndarray:
        """Position of the smallest gram (leftmost if tied) of the window at each position."""
        least = grams & ~POSITION
        least |= np.arange(len(grams), dtype=np.uint64)
        width, span = self.length - self.gram + 1, 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
        return (least & POSITION).astype(np.int64)


class Parts(NamedTuple):
    """Stretches of documents in one array of units, with ``windows`` window starts each."""

    row: np.ndarray  # row of the document in its batch
    first: np.ndarray  # position in the document
    begin: np.ndarray  # position in the array
    windows: np.ndarray

    def blocks(self, shape: WindowShape) -> Iterator[tuple[Parts, int, int]]:
        """Neighbouring parts that are looked at together, and where their units begin and end."""
        at = 0
        while at < len(self.begin):
            until = max(at + 1, int(np.searchsorted(self.begin, self.begin[at] + BLOCK_UNITS)))
            some = Parts(*(column[at:until] for column in self))
            yield some, int(some.begin[0]), int(some.begin[-1] + some.windows[-1] + shape.length - 1)
            at = until


def parts_of(shape: WindowShape, offsets: np.ndarray) -> Parts:
    """Parts of the documents between neighbouring ``offsets``; a long document gets several, so
    that memory doesn't grow with its length."""
    windows = np.maximum(np.diff(offsets) - shape.length + 1, 0)
    pieces = -(-windows // BLOCK_UNITS)
    row = np.repeat(np.arange(len(windows)), pieces)
    first = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * BLOCK_UNITS
    return Parts(row, first, offsets[row] + first, np.minimum(windows[row] - first, BLOCK_UNITS))


def runs_of(shape: WindowShape, docs: np.ndarray, units: np.ndarray, offsets: np.ndarray, hashed: Callable[[np.ndarray], np.ndarray]) -> Runs:
    """Runs of all windows of a batch of documents, whose units lie end to end."""
    found = []
    for parts, begin, end in parts_of(shape, offsets).blocks(shape):
        grams = shape.gram_hashes(hashed(units[begin:end]))
        anchor = shape.anchors(grams)
        cut = np.empty(len(anchor) + 1, bool)
        np.not_equal(anchor[1:], anchor[:-1], out=cut[1:-1])
        cut[parts.begin - begin] = cut[parts.begin - begin + parts.windows] = True
        cuts = np.flatnonzero(cut[1:]) + 1
        cuts = np.concatenate([[0], cuts])
        part = np.repeat(np.arange(len(parts.begin)), np.diff(np.searchsorted(cuts, parts.begin - begin), append=len(cuts)))
        start, stop = cuts[:-1], cuts[1:]
        part = part[:-1]
        inside = start < (parts.begin - begin + parts.windows)[part]
        if not inside.all():
            start, stop, part = start[inside], stop[inside], part[inside]
        text = follow(shape.window_hashes(grams, start), shape.window_hashes(grams, stop - 1))
        text += (stop - start).astype(np.uint64)
        key = scramble(grams[anchor[start]] + FACTOR_B) & KEY_BITS
        place = start + (parts.first - parts.begin + begin)[part]
        found.append(Runs(key, scramble(text), docs[parts.row[part]], place, (stop - start).astype(np.int32)))
    return join_runs(found)


def ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``first[i]``, ``first[i] + 1`` and so on, ``count[i]`` of them, for each i in turn."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def windows_of(shape: WindowShape, runs: Runs, units: np.ndarray, hashed: Callable[[np.ndarray], np.ndarray]) -> Runs:
    """The single windows of runs, from the units that each run covers, laid end to end."""
    found = []
    for parts, begin, end in parts_of(shape, np.append(0, np.cumsum(runs.count + shape.length - 1))).blocks(shape):
        grams = shape.gram_hashes(hashed(units[begin:end]))
        at = ranges(parts.begin - begin, parts.windows)
        key = scramble(shape.window_hashes(grams, at))
        ends = follow(grams[at + shape.length - shape.gram], grams[at])
        start = ranges(runs.start[parts.row] + parts.first, parts.windows)
        found.append(Runs(key, scramble(ends) & MORE_BITS, np.repeat(runs.doc[parts.row], parts.windows), start, np.ones(len(at), np.int32)))
    return join_runs(found)


def settle(runs: Runs, within: bool) -> tuple[Runs, Runs]:
    """Sort runs by key and text, and set apart the repeats: those whose text also occurs in a
    smaller document or, if ``within``, earlier in the same one."""
    order = np.argsort(runs.key, kind="stable")  # linear where the runs are a few sorted indexes
    if not len(order):
        return runs, runs
    key = runs.key[order]
    same = np.zeros(len(order) + 1, bool)
    np.equal(key[1:], key[:-1], out=same[1:-1])
    tied = np.flatnonzero(same[1:] | same[:-1])
    rows = order[tied]
    rows = rows[np.lexsort((runs.start[rows], runs.doc[rows], runs.text[rows], runs.key[rows]))]
    order[tied] = rows
    repeat = np.zeros(len(order), bool)
    if len(tied):
        some = runs.take(rows)
        new = np.append(True, (some.key[1:] != some.key[:-1]) | (some.text[1:] != some.text[:-1]))
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = some.doc > some.doc[first]
        if within:
            later |= some.start > some.start[first]
        repeat[tied] = later
    return runs.take(order[~repeat]), runs.take(order[repeat])


class Levels:
    """Sorted indexes of growing size. A new batch gets an index of its own; indexes of like
    size are merged, and each merge sets apart the repeats that it meets. So every entry is
    merged about log(n) times, however many batches come, and what has been found to repeat is
    never carried on."""

    def __init__(self, within: bool):
        self.within, self.levels = within, []

    def add(self, batch: Runs) -> Iterator[Runs]:
        while self.levels and len(self.levels[-1].key) <= 2 * len(batch.key):
            batch, repeats = settle(join_runs([self.levels.pop(), batch]), self.within)
            yield repeats
        self.levels.append(batch)

    def close(self) -> tuple[Runs, Runs]:
        """One index of everything, and the repeats between the levels."""
        last, self.levels = self.levels, []
        return settle(join_runs(last), self.within)


def unsure(index: Runs, within: bool) -> Runs:
    """Runs of an index whose anchor also stands in other text: some of their windows may repeat."""
    new = np.flatnonzero(np.append(True, index.key[1:] != index.key[:-1])) if len(index.key) else np.empty(0, int)
    size = np.diff(new, append=len(index.key))
    shared = size > 1
    if not within and len(new):
        shared &= np.minimum.reduceat(index.doc, new) < np.maximum.reduceat(index.doc, new)
    return index.take(np.repeat(shared, size))


def neighbours_joined(runs: Runs) -> Runs:
    """The same windows in as few runs as possible; their key and text no longer count."""
    runs = runs.take(np.lexsort((runs.start, runs.doc)))
    if not len(runs.doc):
        return runs
    new = np.flatnonzero(np.append(True, (runs.doc[1:] != runs.doc[:-1]) | (runs.start[1:] > runs.start[:-1] + runs.count[:-1])))
    last = np.append(new[1:], len(runs.doc)) - 1
    return Runs(runs.key[new], runs.text[new], runs.doc[new], runs.start[new], (runs.start[last] + runs.count[last] - runs.start[new]).astype(np.int32))
