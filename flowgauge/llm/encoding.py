"""Encode many texts with a byte-level tokenizer, remembering words."""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache

REMEMBERED_WORDS = 200_000
TEXTS_AT_ONCE = 250
LONG_WORD = 40
# A single space between two other characters always begins a new piece, so texts can be
# cut before it without changing their ids.
CUT = re.compile(r"(?<=\S) (?=\S)")
TWO_BLANKS = re.compile(r"\s\s")
# Byte-level vocabularies write printable Latin-1 bytes as themselves and the others, in order, as the characters from 256 on.
_HIDDEN = [b for b in range(256) if b < 33 or 127 <= b <= 160 or b == 173]
BYTE_NAMES = {b: chr(256 + i) for i, b in enumerate(_HIDDEN)}
SPACE = BYTE_NAMES[32]


def byte_names(text: str) -> str:
    return text.encode("utf-8", "surrogatepass").decode("latin-1").translate(BYTE_NAMES)


def vocabulary_size(tokenizer: str) -> int:
    """Ids that a tokenizer's JSON file defines."""
    content = json.loads(tokenizer)
    return 1 + max([*content["model"]["vocab"].values(), *(t["id"] for t in content.get("added_tokens", []))])


class TextEncoder:
    """Token ids of texts as bytes, `width` bytes an id.

    Natural text repeats its words, so the ids of a word with the space before it are
    looked up; only words not seen lately go through the tokenizer.
    """

    def __init__(self, tokenizer: str, width: int):
        from tokenizers import Tokenizer

        # The tasks of an executor already use all its cores; threads of the tokenizer would only compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.code = {2: "H", 4: "I"}[width]
        self.words: dict[str, bytes] = {}

    def _packed(self, ids: list[int]) -> bytes:
        packed = array(self.code, ids)
        if sys.byteorder == "big":
            packed.byteswap()
        return packed.tobytes()

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [self._packed(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word with a space before it.  One made of letters alone is a single piece for the merge rules."""
        merge = self.tokenizer.model.tokenize
        letters = [word.isalpha() for word in words]
        others = iter(self._ids([f" {word}" for word, plain in zip(words, letters) if not plain]))
        return [self._packed([t.id for t in merge(SPACE + (word if word.isascii() else byte_names(word)))])
                if plain else next(others) for word, plain in zip(words, letters)]

    def _learn(self, words: set[str]) -> list[str]:
        """Look up words not known yet, together, and return them.

        Closing stops and commas after a letter or digit are a piece of their own, so `word,` needs only `word`.
        """
        closed = {}
        for word in words:
            if word[-1:] in (",", "."):
                stem = word.rstrip(",.")
                if stem and stem[-1].isalnum():
                    closed[word] = stem, word[len(stem):]
        stems = list(words.difference(closed).union(stem for stem, _ in closed.values()).difference(self.words))
        self.words.update(zip(stems, self._word_ids(stems)))
        ends = list({end for _, end in closed.values()})
        ends = dict(zip(ends, self._ids(ends)))
        self.words.update((word, self.words[stem] + ends[end]) for word, (stem, end) in closed.items())
        return [*words, *stems]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text; unknown words of some hundred texts go through the tokenizer together."""
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            yield from self._encode(texts[at:at + TEXTS_AT_ONCE])

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        cut = [CUT.split(text) if TWO_BLANKS.search(text) or text != text.strip() else text.split(" ") for text in texts]
        used = set().union(*(words[1:] for words in cut))
        if len(self.words) > REMEMBERED_WORDS:  # go on with those in use, which the frequent ones are
            self.words = {word: self.words[word] for word in used if word in self.words}
        new = self._learn(used.difference(self.words))
        known = self.words.__getitem__
        for first, words in zip(self._ids([words[0] for words in cut]), cut):
            yield first + b"".join(map(known, words[1:]))
        for word in new:
            if len(word) > LONG_WORD:
                self.words.pop(word, None)


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str, width: int) -> TextEncoder:
    """The encoder of this Python process, so that later tasks find the words of earlier ones."""
    return TextEncoder(tokenizer, width)
