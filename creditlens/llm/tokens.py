"""Token ids of whole texts, with the tokenizer run once per distinct word."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from creditlens.llm.ngrams import PerWord

# All characters with the Unicode property White_Space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word with the white space before it. Letters and digits end where an ASCII symbol other
# than an apostrophe follows, but not after the one letter whose lower case ends in a combining
# mark, as tokenizers join marks and symbols.
PIECE = re.compile(rf"[{SPACE}]*[^\W_]++(?<!\u0130)(?=[{SPACE}!-&(-/:-@\[-`{{-~]|\Z)|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

# How byte-level tokenizers write bytes as characters: those that Latin-1 shows stand for
# themselves, the others for the characters from 256 on.
SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in SHOWN)}


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Token ids of texts by a BPE tokenizer that first splits them before white space and between
    a word and punctuation, as byte-level and word-end ones do.

    A text's ids are then those of its words, each with the white space before it, one after the
    other. Words recur, so most are looked up. Words of letters, which such tokenizers never split
    before merging, go straight to the tokenizer's merge rules.
    """

    def __init__(self, path: str, size: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.merge, self.known = self.tokenizer.model.tokenize, PerWord(self._encode_piece, size)
        # How the merge rules see a space and a capital before a letter.
        normal = self.tokenizer.normalizer.normalize_str(" Ab") if self.tokenizer.normalizer else " Ab"
        (seen, _), = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        self.space, self.lower = seen[:-2], seen.endswith("ab")
        self.verbatim = not self.tokenizer.normalizer and self.tokenizer.pre_tokenizer.pre_tokenize_str(" 12345") == [("\u012012345", (0, 6))]

    def _encode_piece(self, piece: str) -> bytes:
        word = piece.removeprefix(" ")
        if word.isascii() and word.isalpha():
            seen = (self.space if len(word) < len(piece) else "") + (word.lower() if self.lower else word)
            return np.array([t.id for t in self.merge(seen)], "<u4").tobytes()
        if self.verbatim and (word.isalpha() or word.isascii() and word.isdigit()):
            seen = piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            return np.array([t.id for t in self.merge(seen)], "<u4").tobytes()
        parts = PIECE.findall(piece)
        if len(parts) != 1:
            return b"".join(map(self.known.__getitem__, parts))
        return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids as unsigned 32-bit integers, without special tokens added."""
        if "  " in text or "\0" in text:
            pieces = PIECE.findall(text)
        else:  # single spaces can be found faster
            pieces = text.replace(" ", "\0 ").split("\0")
        return np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<u4")


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file; a Python worker keeps it from task to task.

    It uses one thread, as Spark already runs a task per core.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path)
