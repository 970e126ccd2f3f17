"""Segmentations of text into the pieces of a fixed public vocabulary.

As in SentencePiece, a space is written ``▁`` and belongs to the word after it, and the text begins
with one. No piece reaches over such a mark, so words are looked at one by one, and equal words of
a batch only once. All words of a batch go through the same steps together, as rows of arrays.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Hash base and spread of the characters in the hashes of pieces.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Words longer than this are gone through in chunks of so many characters.
CHUNK = 64
#: Characters of the words that are looked at together; it bounds the memory of a task.
GROUP_CHARACTERS = 1 << 16


def vocabulary_path(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """The vocabulary's file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Pieces(NamedTuple):
    """A vocabulary as arrays that tasks can look many strings up in; sorted by ``hashes``."""

    hashes: np.ndarray
    ids: np.ndarray
    longest: int
    bytes_from: int  # id of the piece for byte 0; those of the other bytes follow
    size: int
    pairs: np.ndarray  # neighbouring characters within pieces, sorted

    @staticmethod
    def load(path: str) -> Pieces:
        model = SentencePieceProcessor(model_file=path)
        named = {model.id_to_piece(i): i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        named = {p: i for p, i in named.items() if SPACE not in p[1:]}
        codes, lengths = padded(list(named))
        hashes = prefix_hashes(codes)[np.arange(len(lengths)), lengths]
        order = np.argsort(hashes)
        pairs = np.unique(neighbours(codes)[codes[:, 1:] > 0])
        return Pieces(hashes[order], np.array([*named.values()], np.int32)[order], int(lengths.max()), model.piece_to_id("<0x00>"), model.get_piece_size(), pairs)

    def separate(self, word: str) -> list[str]:
        """The word cut wherever no piece can reach over, as no piece has these two neighbours."""
        pairs = neighbours(padded([word])[0])[0]
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        edges = [0, *(np.flatnonzero(self.pairs[at] != pairs) + 1).tolist(), len(word)]
        return [word[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]

    def edges(self, codes: np.ndarray) -> list[np.ndarray]:
        """For each length from 1: the id of the piece of that length which starts at each
        character, or -1."""
        prefix, found = prefix_hashes(codes), []
        power = np.ones(1, np.uint64)
        for length in range(1, min(self.longest, codes.shape[1]) + 1):
            power = power * BASE
            wanted = prefix[:, length:] - prefix[:, :-length] * power
            at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
            found.append(np.where((self.hashes[at] == wanted) & (codes[:, length - 1 :] > 0), self.ids[at], -1))
        return found


def padded(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words plus one, a row each, filled up with zeros; and their lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.zeros((len(words), int(lengths.max(initial=1))), np.uint32)
    flat = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes[np.arange(codes.shape[1]) < lengths[:, None]] = flat + 1
    return codes, lengths


def neighbours(codes: np.ndarray) -> np.ndarray:
    """A number for each two characters that stand side by side in a row."""
    return codes[:, :-1].astype(np.uint64) << np.uint64(32) | codes[:, 1:].astype(np.uint64)


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Hash of the first i characters of each row, for i from 0."""
    spread = codes.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    spread ^= spread >> np.uint64(29)
    out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
    for at in range(codes.shape[1]):
        out[:, at + 1] = out[:, at] * BASE + spread[:, at]
    return out


def numbered(words: Iterable[str]) -> tuple[np.ndarray, list[str]]:
    """A number for each word, and the distinct words in the order of their numbers."""
    known: dict[str, int] = {}
    return np.array([known.setdefault(w, len(known)) for w in words], np.int64), [*known]


def by_length(words: list[str]) -> list[np.ndarray]:
    """Rows of ``words`` in groups of similar length, with up to GROUP_CHARACTERS each."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    bounds = np.searchsorted(lengths[order], [5, 7, 9, 11, 13, 16, 20, 28, 40, CHUNK + 1])
    groups = []
    for group in np.split(order, bounds):
        if len(group):
            most = max(1, GROUP_CHARACTERS // max(1, int(lengths[group[-1]])))
            groups += [group[at : at + most] for at in range(0, len(group), most)]
    return groups
