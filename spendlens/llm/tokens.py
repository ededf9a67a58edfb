"""Tokenizing with public tokenizer files, reusing the ids of words already seen."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cache
from itertools import islice
from threading import Timer

import numpy as np

# Words and parts of words held by a worker, about 100 MB each at most; when full, only the first ones stay:
# frequent words are seen early.
MAX_CACHED_WORDS, KEPT_WORDS = 400_000, 250_000
# Workers outlive their tasks: words not used for so many seconds are let go, so that other work has the memory.
IDLE_SECONDS = 5
# White space for str.split() and re, but symbols for the tokenizers.
SEPARATOR_CONTROLS = "\x1c\x1d\x1e\x1f"
# Letters, then marks: every supported tokenizer encodes the two apart. No apostrophe, which may start a contraction.
PLAIN_WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
DIVIDER = "0"  # a token of its own between letters
WORD_WITH_SPACE = re.compile(r" ?\S+|\s+(?!\S)|\s+")


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON text, read once by the driver and sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class TokenEncoder:
    """Encodes whole texts to ids as little-endian unsigned 32-bit integers.

    Both supported kinds of tokenizer never join text across a word boundary,
    so the ids of a text are those of its words in a row; each word is encoded
    once per worker, and so are the letters that words with different closing
    marks share. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        os.environ.setdefault("RAYON_NUM_THREADS", "1")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        self.split = _word_splitter(spec)
        self.fold = str.lower if "Lowercase" in json.dumps(spec.get("normalizer")) else str
        self.idle = Timer(0, self.forget)
        self.forget()

    def forget(self) -> None:
        """Let the ids of all words go; a call that is using them keeps its own."""
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_letters(self, runs: list[str]) -> list[bytes]:
        """Ids of runs of letters, encoded as one text with dividers: far cheaper than one call each."""
        divider = np.frombuffer(self._encode([DIVIDER])[0], np.uint32)[0]
        out = []
        for at in range(0, len(runs), 1000):
            ids = self._encode([DIVIDER.join([*runs[at:at + 1000], ""])])[0]
            start = 0
            for end in (np.flatnonzero(np.frombuffer(ids, np.uint32) == divider) * 4).tolist():
                out.append(ids[start:end])
                start = end + 4
        return out

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each of the distinct ``words``."""
        plain, other = {}, []
        for word in words:
            match = PLAIN_WORD.fullmatch(word)
            if match:
                plain[word] = self.fold(match[1]), match[2]
            else:
                other.append(word)
        parts = self.parts
        letters = list({a for a, _ in plain.values() if a not in parts})
        marks = list({b for _, b in plain.values() if b not in parts})
        parts.update(zip(letters, self._encode_letters(letters), strict=True))
        parts.update(zip(marks, self._encode(marks), strict=True))
        ids = {w: parts[a] + parts[b] for w, (a, b) in plain.items()}
        self.parts = _bounded(parts)
        return ids | dict(zip(other, self._encode(other), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, without special tokens."""
        if self.split is None:
            return self._encode(texts)
        self.idle.cancel()
        whole = [any(c in text for c in SEPARATOR_CONTROLS) for text in texts]
        words = [[] if apart else self.split(text) for text, apart in zip(texts, whole, strict=True)]
        known = self.words = _bounded(self.words)
        known.update(self._encode_words(list(set().union(*words).difference(known))))
        ids = known.__getitem__
        self.idle = Timer(IDLE_SECONDS, self.forget)
        self.idle.daemon = True
        self.idle.start()
        return [self._encode([text])[0] if apart else b"".join(map(ids, row))
                for text, apart, row in zip(texts, whole, words, strict=True)]


def _bounded(words: dict[str, bytes]) -> dict[str, bytes]:
    return words if len(words) <= MAX_CACHED_WORDS else dict(islice(words.items(), KEPT_WORDS))


def _word_splitter(spec: dict):
    """How to cut a text into parts that the tokenizer encodes independently; None when not known."""
    pre = spec.get("pre_tokenizer") or {}
    if pre.get("type") == "ByteLevel" and pre.get("use_regex") and not pre.get("add_prefix_space"):
        return WORD_WITH_SPACE.findall if spec.get("normalizer") is None else None
    steps = pre.get("pretokenizers") or [{}]
    drops_space = steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed" and steps[0].get("invert")
    return str.split if drops_space and "\\s\\p{L}\\p{N}" in json.dumps(steps[0]).replace("\\\\", "\\") else None


@cache
def encoder(tokenizer_json: str) -> TokenEncoder:
    """One encoder per worker process and tokenizer."""
    return TokenEncoder(tokenizer_json)
