"""Token ids of whole texts, quickly: each distinct word goes through the tokenizer once per worker."""

from __future__ import annotations

import os
import re

import numpy as np

#: Words remembered by one worker; about 150 bytes each.
REMEMBERED = 700_000
#: Characters that `str.split` takes for white space and the tokenizer does not.
ODD_SPACE = re.compile("[\x1c-\x1f]")


class WordEncoder(dict):
    """Ids as little-endian unsigned 32-bit integers, the same as the tokenizer gives for the whole text.

    Only right for tokenizers that drop white space and never join characters across it. Texts that
    spell out a special token, or hold separators on which the two disagree, go through the tokenizer whole.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(",.")
        if core.isascii() and core.isalpha():
            lower = core.lower()
            if lower != word:
                return self[lower] + (self[word[len(core) :]] if core != word else b"")
            ids = np.array([t.id for t in self.model.tokenize(word)], dtype="<u4").tobytes()
        else:
            ids = self.whole(word)
        if len(self) < REMEMBERED and len(word) < 100:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(s in text for s in self.special) or ODD_SPACE.search(text):
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.split()))


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for the tokenizer file at `path`."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
