"""Token ids of whole texts, by a public tokenizer, word by word.

The word-level BPE vocabulary encodes every stretch between white space on its
own, so a text's ids are the ids of its words in order. Words repeat far more
often than texts, so each worker keeps the ids of the words it has met, in
bounded memory.
"""

from __future__ import annotations

import functools
import os
import re
import struct

from tokenizers import Tokenizer

WORD_FILE = "word_bpe_49k.json"
KEPT_WORDS = 690_000  # just below the size at which the table would double
LONGEST_KEPT = 64
#: Python's split takes these for white space, the tokenizer for symbols.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def tokenizer_path(path: str | None = None) -> str:
    """The given file, or the word-level vocabulary in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Little-endian 32-bit ids of words; ``encode`` joins those of a text."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.normalizer, self.splitter = (self.tokenizer.model, self.tokenizer.normalizer, self.tokenizer.pre_tokenizer)

    def encode(self, text: str) -> bytes:
        words = re.split("[ \t\r\n]+", text) if any(s in text for s in SEPARATORS) else text.split()
        return b"".join(map(self.__getitem__, words))

    def __missing__(self, word: str) -> bytes:
        ids = self._ids(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def _ids(self, word: str) -> bytes:
        if word[-1:] in (".", ",") and word[:-1].lower().isalnum():  # a mark after letters or digits is a token of its own
            return self[word[:-1]] + self[word[-1]]
        if word.isascii() and word.isalpha():
            if not word.islower():
                return self[word.lower()]
            pieces = [word]
        elif "<|" in word:  # may hold a special token
            return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        else:
            pieces = [p for p, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(word))]
        return _packed([t.id for p in pieces for t in self.model.tokenize(p)])


@functools.cache
def word_ids(path: str) -> WordIds:
    """One table of words for each worker and tokenizer file."""
    return WordIds(path)
