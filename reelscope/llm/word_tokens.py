"""Token ids of whole texts from a word-level BPE vocabulary.

The vocabulary drops white space and treats every word alone, so a text is
cut at white space and each distinct word is encoded once per task.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from tokenizers import Tokenizer

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
_CACHED_WORDS = 400_000
_WINDOW = 1 << 20
_CONTROL = re.compile("[\x1c-\x1f]")
_PLAIN_SPACE = re.compile("[ \t\r\n]+")
_SPACE = re.compile(r"\s")
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def windows(text: str) -> Iterator[str]:
    """Parts of bounded length, cut at white space."""
    at = 0
    while len(text) - at > _WINDOW:
        space = _SPACE.search(text, at + _WINDOW)
        end = space.start() if space else len(text)
        yield text[at:end]
        at = end
    yield text[at:]


def byte_characters() -> dict[int, str]:
    """The visible character that stands for each byte in the vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTokenizer:
    """Encodes texts as little-endian unsigned 32-bit ids, with a bounded cache of words."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.written = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        visible = byte_characters()
        self.letters = {c: "".join(visible[b] for b in chr(c).encode()) for c in range(0xC0, 0x100)}
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids of the text, then the id that ends a document."""
        parts = [self._window(part) for part in windows(text or "")]
        return b"".join(parts) + END_OF_DOCUMENT.to_bytes(4, "little")

    def _window(self, text: str) -> bytes:
        # str.split() also cuts at control characters, which the vocabulary keeps.
        words = _PLAIN_SPACE.split(text) if _CONTROL.search(text) else text.split()
        new = set(words).difference(self.known)
        if new:
            if len(self.known) + len(new) > _CACHED_WORDS:
                self.known.clear()
                new = set(words)
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: set[str]) -> None:
        # A comma or stop after a letter or digit is always a token of its own.
        ends = {w for w in words if len(w) > 1 and w[-1] in ".," and w[-2].isalnum()}
        bare = {w[:-1] for w in ends} | {w[-1] for w in ends} | (words - ends)
        other = []
        for word in bare.difference(self.known):
            if _LATIN.fullmatch(word):
                # Nothing to normalise or split: the model can take the word as it is.
                low = word.lower()
                tokens = self.model.tokenize(low if low.isascii() else low.translate(self.letters))
                self.known[word] = b"".join([self.written[t.id] for t in tokens])
            else:
                other.append(word)
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.known[word] = b"".join([self.written[i] for i in found.ids])
        for word in ends:
            self.known[word] = self.known[word[:-1]] + self.known[word[-1]]


cloudpickle.register_pickle_by_value(sys.modules[__name__])
