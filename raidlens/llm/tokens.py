"""Subword ids of whole texts, by a public tokenizer file."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np

VOCABULARY = "word_bpe_49k.json"


def vocabulary_path(path: str | None = None, name: str = VOCABULARY) -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def whole_words(path: str) -> Callable[[list[str]], list[bytes]]:
    """Encodes words on their own with a tokenizer file that ignores case.

    Such a tokenizer splits letters from punctuation, so "Word," is encoded as "word" and ",", and
    each of them only once.
    """
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    known = {"": b""}
    vocabulary = tokenizer.get_vocab()
    closes = np.zeros(max(vocabulary.values()) + 1, bool)
    closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def parts(word: str) -> tuple[str, str]:
        letters, mark = (word[:-1], word[-1]) if word[-1:] in (".", ",") else (word, "")
        if not letters.isalpha():
            return word, ""
        return letters.lower() if letters.isascii() else letters, mark

    def encode(words: list[str]) -> list[bytes]:
        if len(known) > 1_000_000:
            known.clear()
            known[""] = b""
        split = [parts(w) for w in words]
        new = list({x for pair in split for x in pair if x not in known})
        plain = [x for x in new if x.isalpha()]
        # Runs of letters are encoded as one text: the last id of each ends a word.
        ids = np.array(tokenizer.encode(" ".join(plain), add_special_tokens=False).ids, np.uint32)
        data, at = ids.tobytes(), [0, *(4 * np.flatnonzero(closes[ids]) + 4).tolist()]
        rest = [x for x in new if not x.isalpha()]
        if len(at) == len(plain) + 1:
            known.update(zip(plain, [data[a:b] for a, b in zip(at, at[1:])]))
        else:  # a letter that falls apart in lower case, such as a dotted capital I
            rest = new
        for x, found in zip(rest, tokenizer.encode_batch(rest, add_special_tokens=False)):
            known[x] = array("I", found.ids).tobytes()
        return [known[a] + known[b] for a, b in split]

    return encode


def spaced_words(path: str) -> Callable[[list[str]], list[bytes]]:
    """Encodes words, each with a space before it, with a file of byte-pair ranks.

    All words are encoded as one text: only the first id of a word starts with a space.
    """
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    opens = np.zeros(max(ranks.values()) + 1, bool)
    opens[[i for token, i in ranks.items() if token.startswith(b" ")]] = True

    def encode(words: list[str]) -> list[bytes]:
        ids = np.array(encoding.encode_ordinary(" " + " ".join(words)), np.uint32)
        data, at = ids.tobytes(), [*(4 * np.flatnonzero(opens[ids])).tolist(), 4 * len(ids)]
        return [data[a:b] for a, b in zip(at, at[1:])]

    return encode


class WordEncoder:
    """Encodes texts word by word and remembers the ids of the words it has seen.

    The tokenizers never join characters across white space, so the ids of a text are those of its
    words in order, and frequent words are looked up instead of encoded again. The memory of words
    is emptied when it is full.
    """

    def __init__(self, path: str, remember: int = 1_000_000):
        self.encode = spaced_words(path) if path.endswith(".tiktoken") else whole_words(path)
        self.remember = remember
        self.known: dict[str, bytes] = {}

    def ids(self, words: list[str]) -> bytes:
        """The ids of the words in order, as little-endian 32-bit numbers."""
        try:
            return b"".join([self.known[w] for w in words])
        except KeyError:
            if len(self.known) > self.remember:
                self.known.clear()
            new = list({w for w in words if w not in self.known})
            self.known.update(zip(new, self.encode(new)))
            return b"".join([self.known[w] for w in words])

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text is empty."""
        return [self.ids((text or "").replace("\n", " ").split(" ")) for text in texts]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, kept between tasks."""
    return WordEncoder(path)
