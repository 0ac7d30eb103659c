"""Token ids of a word-level BPE vocabulary file, fast enough for whole corpora.

``tokenizers`` defines the result.  It follows every character through its
normalization, which costs several times the merging itself; ordinary text
doesn't need that.  For it the same vocabulary runs in ``tiktoken``: an
end-of-word mark becomes a blank behind the word, and words are parted by
string replacement.  Anything unusual (control and combining characters,
apostrophes, special tokens) is left to ``tokenizers``.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

WORD_END = "</w>"
# Capitals whose lower case depends on what follows, or is more than one character.
ODD_CAPITALS = "Σİ"


def byte_characters() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte.

    Printable Latin-1 characters stand for themselves, other bytes in turn
    for the characters from U+0100.
    """
    printable = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    others = [b for b in range(256) if b not in printable]
    return {**{chr(b): b for b in printable}, **{chr(0x100 + i): b for i, b in enumerate(others)}}


@cache
def _kind(char: str) -> str:
    """L for a letter, N for a number, P for other visible characters, a blank for white space, X for the unusual."""
    if char in " \n\t\r":
        return " "
    major = unicodedata.category(char)[0]
    return "X" if major in "CZM" or char == "'" else {"L": "L", "N": "N"}.get(major, "P")


class WordEncoder:
    """Encodes texts with one vocabulary file."""

    def __init__(self, path: str) -> None:
        self.whole = Tokenizer.from_file(path)
        table = byte_characters()
        ranks = {
            bytes(table[c] for c in token.removesuffix(WORD_END)) + (b" " if token.endswith(WORD_END) else b""): number
            for token, number in self.whole.get_vocab(with_added_tokens=False).items()
            if not token.startswith("<|")
        }
        self.fast = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        """The text's ids as unsigned 32-bit numbers, without special tokens around them."""
        plain = text if text.isascii() else unicodedata.normalize("NFC", text)
        unusual = any(c in plain for c in ODD_CAPITALS) or "<|" in text
        plain = plain.lower()
        chars = {c: _kind(c) for c in set(plain)}
        if unusual or "X" in chars.values():
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)
        marks = [c for c, kind in chars.items() if kind == "P"]
        for c in marks:
            plain = plain.replace(c, f"\0{c}\0")
        if marks:
            plain = plain.replace("\0\0", "")  # marks in a row are one word
        for c, kind in chars.items():
            if kind == "N":
                plain = plain.replace(c, f"\0{c}\0")  # each digit is a word
            elif kind == " " and c != " ":
                plain = plain.replace(c, " ")
        return self.fast.encode_to_numpy(plain.replace("\0", " ") + " ")


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder per file and process."""
    return WordEncoder(path)
