"""Tokenize each distinct word once.

The public tokenizers used here never form a token across a place where white space follows another
character, so a text's tokens are the tokens of the parts between such places. Real text repeats its
words, hence most parts are looked up instead of encoded.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

MEMO_ENTRIES = 1_000_000
_MEMO_CHARS = 64
_SEPARATOR = re.compile("[\x1c-\x1f]")
_UNIT = re.compile(r"\s*\S+|\s+")
# Python takes U+001C to U+001F for white space, the tokenizers take them for symbols
_UNIT_WITH_SEPARATORS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


def split_units(text: str) -> list[str]:
    """Parts of ``text`` that can be tokenized separately; joined they give the text."""
    return (_UNIT_WITH_SEPARATORS if _SEPARATOR.search(text) else _UNIT).findall(text)


def split_words(text: str) -> list[str]:
    """As ``split_units`` for tokenizers that drop white space: the parts come without it."""
    return split_units(text) if _SEPARATOR.search(text) else text.split()


class UnitMemo:
    """Results of ``encode`` by unit. It holds a bounded number of short units and starts anew when full."""

    def __init__(self, encode: Callable[[list[str]], list], entries: int = MEMO_ENTRIES) -> None:
        self.encode, self.entries, self.known = encode, entries, {}

    def look_up(self, texts: list[list[str]]) -> dict:
        """A mapping that has every unit of ``texts``."""
        units = set().union(*texts)
        todo = list(units.difference(self.known))
        if not todo:
            return self.known
        found = dict(zip(todo, self.encode(todo), strict=True))
        short = {u: v for u, v in found.items() if len(u) <= _MEMO_CHARS}
        if len(self.known) + len(short) > self.entries:
            found |= {u: self.known[u] for u in units.intersection(self.known)}
            self.known = short
            return found
        self.known |= short
        return self.known if len(short) == len(found) else self.known | found


def load_tokenizer(path: str):
    """A tokenizer of the tokenizers library that keeps to the calling thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)
