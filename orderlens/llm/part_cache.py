"""Token ids of text parts, each encoded once and kept while it stays in use.

Tokenizers that never join a word to the white space behind it encode a text
like its parts one after another, where a part is a run of white space with
the word behind it. Most parts of a corpus repeat, so their ids are looked
up. New parts are encoded together as one string, and the ids are cut where a
part ends: this costs far less than one call for each part.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np

#: Parts after which a new generation begins. Two generations are kept.
GENERATION = 60_000
#: Parts that are encoded as one string.
TOGETHER = 4096


class PartCache:
    """Encodes texts part by part.

    ``spaces`` is the inside of a regular-expression class, ``encode`` maps a
    string to its ids, and ``widths`` holds the bytes that each id stands for.
    Parts of the older generation that come up again move to the newer one, so
    the frequent ones stay and memory is bounded.
    """

    def __init__(self, spaces: str, encode: Callable[[str], Iterable[int]], widths: np.ndarray) -> None:
        self.split = re.compile(f"[{spaces}]*[^{spaces}]+|[{spaces}]+").findall
        self.joins = re.compile(f"[{spaces}]+[^{spaces}]+").fullmatch
        self.encode, self.widths = encode, widths
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; none for an empty one."""
        if len(self.recent) > GENERATION:
            self.older, self.recent = self.recent, {}
        parts = [self.split(text) for text in texts]
        recent, older, new = self.recent, self.older, []
        for part in set().union(*parts).difference(recent):
            if part in older:
                recent[part] = older[part]
            else:
                new.append(part)
        joined = [part for part in new if self.joins(part)]
        for at in range(0, len(joined), TOGETHER):
            self._learn(joined[at : at + TOGETHER])
        for part in new:
            if part not in recent:
                self._learn([part])
        return [np.frombuffer(b"".join(map(recent.__getitem__, some)), "<u4") for some in parts]

    def _learn(self, parts: list[str]) -> None:
        ids = np.array(self.encode("".join(parts)), "<u4")
        ends = np.cumsum([len(part.encode()) for part in parts])
        cuts = np.searchsorted(np.cumsum(self.widths[ids]), ends) + 1
        data, at = ids.tobytes(), 0
        for part, cut in zip(parts, (4 * cuts).tolist()):
            self.recent[part] = data[at:cut]
            at = cut
