"""Token ids of texts under a word-based tokenizer, each word encoded once."""

from __future__ import annotations

import functools
import itertools
from operator import attrgetter

import numpy as np
from tokenizers import Tokenizer

TAIL = b".,!?;:%$&*#|"  # signs that end words; after letters or digits they are encoded apart

# Byte-level vocabularies write every byte as a visible character: itself, or one from 256 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SIGNS = dict(zip(sorted(set(range(256)).difference(_VISIBLE)), range(256, 512)))

_token_id = attrgetter("id")


def _lettered(word: bytes) -> bool:
    """Whether a word is letters alone."""
    return word.isalpha() or not word.isascii() and word.decode("utf-8", "replace").isalpha()


class WordTokens:
    """Encodes texts word by word and remembers the ids of words.

    Right for tokenizers that drop case and white space, never join two words, part
    letters from signs, and mark the last token of each part with ``</w>``: the ids of a
    text are then the ids of its words in turn.  The memory is emptied when it
    holds ``most_words``."""

    def __init__(self, path: str, most_words: int = 800_000):
        self.tokenizer, self.most_words = Tokenizer.from_file(path), most_words
        self.vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_part = np.zeros(max(self.vocabulary.values()) + 1, bool)
        self.ends_part[[i for token, i in self.vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.index: dict[bytes, int] = {}
        self.ids, self.ends, self.used = np.zeros(1 << 16, np.uint16 if len(self.ends_part) <= 1 << 16 else np.uint32), np.zeros(1 << 14, np.int32), 0

    def _add(self, words: list[bytes], ids: np.ndarray, sizes: np.ndarray) -> None:
        known = len(self.index)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while known + len(words) + 1 > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[self.used:self.used + len(ids)] = ids
        self.ends[known + 1:known + 1 + len(words)] = self.used + np.cumsum(sizes)
        self.used += len(ids)
        self.index.update(zip(words, range(known, known + len(words))))

    def _encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(itertools.chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def _learn(self, words: set[bytes]) -> None:
        parts = {}  # words that end in signs: what comes before these, and the signs
        for word in words:
            core = word.rstrip(TAIL)
            if core != word and (core.isalnum() or _lettered(core)):
                parts[word] = core, word[len(core):]
        single = words.difference(parts).union(itertools.chain.from_iterable(parts.values())).difference(self.index)
        plain, found, stops = [], [], []
        normalized, tokenized = self.tokenizer.normalizer.normalize_str, self.tokenizer.model.tokenize
        for word in single:
            if _lettered(word):
                text = word.decode() if word.isascii() else normalized(word.decode("utf-8", "replace"))
                if text.isalpha():  # lower case parts some letters from their accents
                    sign = text if text.isascii() else text.encode().decode("latin-1").translate(_SIGNS)
                    found.extend(map(_token_id, tokenized(sign)))  # one word needs no splitting
                    plain.append(word)
                    stops.append(len(found))
        self._add(plain, np.array(found, np.uint32), np.diff(stops, prepend=0))
        others = [w for w in single if w not in self.index]
        self._add(others, *self._encode(others))
        places = np.fromiter(map(self.index.__getitem__, itertools.chain.from_iterable(parts.values())), np.int64, 2 * len(parts))
        ids, sizes = self._gather(places)
        self._add(list(parts), ids, sizes[::2] + sizes[1::2])

    def _gather(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known words, and the number of each."""
        starts, sizes = self.ends[at], self.ends[at + 1] - self.ends[at]
        return self.ids[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))], sizes

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text."""
        # The tokenizer ignores case, and only ASCII letters and white space are touched here.
        split = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts]
        words = list(itertools.chain.from_iterable(split))
        if len(self.index) > self.most_words:
            self._forget()
        places = np.fromiter(map(self.index.get, words, itertools.repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(places < 0).tolist()
        if new:
            self._learn({words[i] for i in new})
            places[new] = [self.index[words[i]] for i in new]
        ids, sizes = self._gather(places)
        stops = np.append(0, np.cumsum(sizes))[np.cumsum([0] + [len(words) for words in split])]
        return [ids[a:b].astype(np.uint32) for a, b in itertools.pairwise(stops.tolist())]


@functools.lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """An encoder that the tasks of a worker process share, with the words it knows."""
    return WordTokens(path)
