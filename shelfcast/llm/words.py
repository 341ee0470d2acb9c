"""Words of a text as 64-bit codes, and the codes of runs of words."""

from __future__ import annotations

import functools

import numpy as np
import xxhash

KEPT_WORDS = 400_000
LONGEST_KEPT = 64
#: Odd constants that mix codes; any odd numbers of this size would do.
STEP, FINISH = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class WordCodes(dict):
    """Codes of words by their letters and digits in lower case, so case and marks make no difference; marks alone have none."""

    def of(self, text: str) -> np.ndarray:
        """The codes of a text's words in order."""
        return self.placed(text.split())[0]

    def placed(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The codes of those words that have one, and their places in ``words``."""
        codes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        places = np.flatnonzero(codes)
        return codes[places], places

    def __missing__(self, word: str) -> int:
        plain = "".join(c for c in word.lower() if c.isalnum())
        code = xxhash.xxh3_64_intdigest(plain) or 1 if plain else 0
        if len(word) <= LONGEST_KEPT:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = code
        return code


@functools.cache
def word_codes() -> WordCodes:
    """One table of words for each worker."""
    return WordCodes()


def runs(codes: np.ndarray, width: int) -> np.ndarray:
    """One code for each run of ``width`` words in order; a shorter text is one run of all its words."""
    width = min(width, len(codes))
    n = len(codes) - width + 1 if width else 0
    mixed = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        mixed = (mixed ^ codes[k : k + n]) * STEP
        mixed ^= mixed >> np.uint64(29)
    return mixed * FINISH
