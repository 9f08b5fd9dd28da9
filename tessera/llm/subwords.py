"""Cut texts into the pieces that byte-level pair encoding treats one by one.

The split pattern is costly to run over a whole text, and most pieces repeat. A
piece never goes on past a single space before a visible character, so texts are
cut there, and the pattern runs once for each distinct cut.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import regex

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN)


class Cuts(dict):
    """Numbers the distinct cuts of texts in order of appearance.

    Keys are cuts without the space that they start with; cuts that start otherwise are
    in ``bare``. ``new`` lists the cuts numbered since it was last emptied. What follows a
    space and is empty or a blank ran into another blank, where the rule above doesn't hold;
    it gets number -1, and its text is cut by the pattern instead.
    """

    def __init__(self) -> None:
        self.bare: dict[str, int] = {}
        self.new: list[str] = []
        self.count = 0

    def __missing__(self, rest: str) -> int:
        if not rest or rest[0].isspace():
            return -1
        self[rest] = number = self._add(" " + rest)
        return number

    def _add(self, cut: str) -> int:
        self.new.append(cut)
        self.count += 1
        return self.count - 1

    def number(self, piece: str) -> int:
        if piece[0] == " " and (at := self[piece[1:]]) >= 0:
            return at
        at = self.bare.get(piece)
        if at is None:
            at = self.bare[piece] = self._add(piece)
        return at

    def of(self, text: str) -> np.ndarray:
        """The numbers of a text's cuts, in order."""
        if not text:
            return np.zeros(0, np.int32)
        first, *rest = text.split(" ")
        numbers = np.fromiter(map(self.__getitem__, rest), np.int32, len(rest))
        if (numbers < 0).any():
            return np.array([self.number(p) for p in SPLIT.findall(text)], np.int32)
        return np.concatenate([np.array([self.number(first)] if first else [], np.int32), numbers])

    def keep(self, numbers: np.ndarray) -> None:
        """Forget all cuts but these, which are numbered anew in this order."""
        place = np.full(self.count, -1)
        place[numbers] = np.arange(len(numbers))
        place = place.tolist()
        kept = [(cut, place[n]) for cut, n in self.items() if place[n] >= 0]
        self.clear()
        self.update(kept)
        self.bare = {cut: place[n] for cut, n in self.bare.items() if place[n] >= 0}
        self.count = len(numbers)


class Ragged:
    """Lists of different lengths in one array, for picking many of them at once."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values, self.sizes = values, sizes
        self.starts = np.cumsum(sizes) - sizes

    def pick(self, rows: np.ndarray) -> np.ndarray:
        """The lists at ``rows``, one after the other."""
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[rows] - (ends - sizes), sizes)
        return self.values[at]


class TextEncoder:
    """Encodes texts with a function that encodes a list of pieces; it seldom sees a piece twice.

    Cuts are remembered from call to call, until they take about ``REMEMBERED`` bytes. Then
    those that came only once are forgotten, and of the others at least the rarer ones that
    fill more than half of the space. A call adds cuts, so callers pass about a megabyte of texts at a time.
    """

    REMEMBERED = 96 << 20
    #: Bytes that a cut takes beside its characters: an entry of a dictionary, a string, a number and its ids.
    CUT_BYTES = 250
    AT_ONCE = 4096
    #: Pieces that are remembered by themselves, for cuts with several.
    PIECES = 1 << 16

    def __init__(self, encode_pieces: Callable[[list[str]], list[list[int]]], remembered: int | None = None):
        self.encode_pieces = encode_pieces
        self.most = remembered or self.REMEMBERED
        self.cuts, self.ids = Cuts(), np.zeros(0, np.uint32)
        self.sizes, self.uses = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.known: dict[str, list[int]] = {}
        self.held = 0

    def forget(self) -> None:
        often = np.flatnonzero(self.uses > 1)
        most = len(self.uses) // 2
        if len(often) > most:
            often = np.sort(often[np.argsort(-self.uses[often], kind="stable")[:most]])
        self.held = self.held * len(often) // max(len(self.uses), 1)
        self.ids = Ragged(self.ids, self.sizes).pick(often)
        self.sizes, self.uses = self.sizes[often], self.uses[often] // 2
        self.cuts.keep(often)

    def encode_cuts(self, cuts: list[str]) -> list[list[int]]:
        if len(self.known) > self.PIECES:
            self.known = {}
        # Most cuts are a space and letters, which is one piece that no other cut is equal to.
        plain = [c[0] == " " and c.isascii() and c[1:].isalpha() for c in cuts]
        pieces = [SPLIT.findall(c) for c, one in zip(cuts, plain) if not one]
        new = list({p for found in pieces for p in found if p not in self.known})
        self.known.update(zip(new, self._encoded(new)))
        whole = iter(self._encoded([c for c, one in zip(cuts, plain) if one]))
        others = ([i for p in found for i in self.known[p]] for found in pieces)
        return [next(whole) if one else next(others) for one in plain]

    def _encoded(self, pieces: list[str]) -> list[list[int]]:
        return [ids for start in range(0, len(pieces), self.AT_ONCE)
                for ids in self.encode_pieces(pieces[start:start + self.AT_ONCE])]

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if self.held > self.most:
            self.forget()
        found = [self.cuts.of(t) for t in texts]
        cuts, self.cuts.new = self.cuts.new, []
        self.held += sum(map(len, cuts)) + len(cuts) * self.CUT_BYTES
        new = self.encode_cuts(cuts)
        self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, new), np.int64, len(new))])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(new), np.uint32)])
        uses = np.bincount(np.concatenate([np.zeros(0, np.int32), *found]), minlength=len(self.sizes))
        uses[:len(self.uses)] += self.uses
        self.uses = uses
        words = Ragged(self.ids, self.sizes)
        return [words.pick(f) for f in found]
