"""Token ids of whole texts by a public vocabulary file, with the ids of words seen before remembered."""

from __future__ import annotations

import os
from collections.abc import Collection
from functools import lru_cache
from itertools import islice

import numpy as np

#: When the words it remembers take so many bytes, a worker keeps only those that it meets again.
REMEMBERED = 64 << 20

#: The dictionary entry and the two objects of a word, without their letters and ids.
WORD_BYTES = 150

#: How many words a worker remembers from one task to the next. The first ones met are mostly the common ones.
KEPT_WORDS = 150_000

#: Byte-level vocabularies write a byte that does not print as the next letter from U+0100 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_LETTERS = {b: 256 + n for n, b in enumerate(_HIDDEN)}

END = np.zeros(1, "<u4").tobytes()


def vocabulary(path: str | None = None) -> str:
    """The contents of a tokenizer file; by default the word-level BPE in the folder `TOKENIZER_DIR`."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts word by word, for byte-level tokenizers that ignore case and drop white space.

    Such a tokenizer gives a text the ids of its words one after another, so each word is encoded once
    and looked up from then on.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.ids: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}
        self.size = 0

    def encode(self, text: bytes) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers, without special tokens around them."""
        # Special tokens are written as <|name|> and are the only thing that case matters for.
        words = (text if b"<|" in text else text.lower()).split()
        try:
            return b"".join(map(self.ids.__getitem__, words))
        except KeyError:
            self._learn(words)
            return b"".join(map(self.ids.__getitem__, words))

    def end_task(self) -> None:
        """Forgets all but the first words, so that an idle worker holds little memory."""
        self.ids, self.earlier = dict(islice(self.ids.items(), KEPT_WORDS)), {}
        self.size = self._bytes(self.ids)

    def _bytes(self, words: Collection[bytes]) -> int:
        """At most so many bytes are taken by these words; each letter has an id of 4 bytes at worst."""
        return WORD_BYTES * len(words) + 5 * sum(map(len, words))

    def _learn(self, words: list[bytes]) -> None:
        if self.size > REMEMBERED:
            self.ids, self.earlier, self.size = {}, self.ids, 0
        new = [word for word in dict.fromkeys(words) if word not in self.ids]
        self.size += self._bytes(new)
        self.ids |= {word: self.earlier[word] for word in new if word in self.earlier}
        new = [word for word in new if word not in self.ids]
        # "word." is a word and a full stop, each of which is more often known than both together.
        ends = [word for word in new if word[-1:] in (b".", b",") and word[:-1].decode()[-1:].isalpha()]
        stems = [word[:-1] for word in ends]
        wanted = {*new, *stems, *(word[-1:] for word in ends)}.difference(ends)
        self._encode([word for word in wanted if word not in self.ids])
        for word, stem in zip(ends, stems):
            self.ids[word] = self.ids[stem] + self.ids[word[-1:]]

    def _encode(self, words: list[bytes]) -> None:
        others = []
        for word in words:
            low = word.decode().lower()
            # Latin letters alone are one word to the tokenizer, and its model can be asked directly.
            if low.isalpha() and max(low) < "\u0250":
                letters = low.encode().decode("latin-1").translate(BYTE_LETTERS)
                self.ids[word] = b"".join(t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(letters))
            else:
                others.append(word)
        if not others:
            return
        found = self.tokenizer.encode([w.decode() for w in others], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        stops = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(others)), "right")
        start = 0
        for word, stop in zip(others, stops.tolist()):
            self.ids[word] = ids[start:stop].tobytes()
            start = stop


@lru_cache(maxsize=2)
def word_encoder(vocabulary: str) -> WordEncoder:
    """One encoder for each worker process; a task that is done with it calls `end_task`."""
    return WordEncoder(vocabulary)
