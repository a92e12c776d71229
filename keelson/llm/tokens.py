"""Token ids of texts, equal to what the ``tokenizers`` library gives for whole texts."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: White space in which a byte-level split pattern looks further than one character.
_LONG_GAP = re.compile(r"\s\s(?:\s|\Z)")


class Encoder:
    """Encodes many texts, each distinct word once.

    Byte-level vocabularies split a text before every space or line break that stands alone
    or in a pair, whatever surrounds it, so the parts can be encoded by themselves and looked
    up afterwards.  Texts with longer gaps, and other kinds of vocabulary, go to the library
    whole.  At most ``memory`` words are remembered.
    """

    def __init__(self, path: str, memory: int = 300_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each task has one core
        self.library = Tokenizer.from_file(path)
        rules = json.loads(self.library.to_str())
        split = rules["pre_tokenizer"] or {}
        self.special = [x["content"] for x in rules["added_tokens"]]
        self.longest_special = max(map(len, self.special), default=0)
        self.by_word = (rules["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex")
                        and not split.get("add_prefix_space"))
        self.memory, self.known = memory, {}
        pieces = self.library.get_vocab(with_added_tokens=False)
        self.width = np.zeros(max(pieces.values(), default=0) + 1, np.int64)  # bytes of each id
        self.width[list(pieces.values())] = list(map(len, pieces))

    def ids(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers, without begin or end tokens."""
        parts = [self._words(x) for x in texts]
        known = self.known
        if len(known) > self.memory:
            known.clear()
        new = set().union(*parts).difference(known)
        single = [x for x in new if self.by_word and len(x) > 1 and x[0] == " " and x[1:] == "".join(x.split())
                  and not any(y in x for y in self.special)]
        for at in range(0, len(single), 20_000):
            self._learn(single[at:at + 20_000])
        rest = list(new.difference(single))
        for word, got in zip(rest, self.library.encode_batch_fast(rest, add_special_tokens=False)):
            known[word] = np.array(got.ids, "<u4").tobytes()
        return [b"".join(map(known.__getitem__, x)) for x in parts]

    def _learn(self, words: list[str]) -> None:
        """Encodes words that each begin with their only space as one text, and cuts its ids by their bytes."""
        ids = np.array(self.library.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum([len(x.encode()) for x in words])) + 1
        raw, start = ids.tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist()):
            self.known[word] = raw[start:end]
            start = end

    def _words(self, text: str) -> list[str]:
        if not self.by_word or "\0" in text or any(x in text for x in self.special) or _LONG_GAP.search(text):
            return [text]
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, loaded once per Python process."""
    return Encoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
