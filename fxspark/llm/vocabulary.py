"""Tokenizer files: where they are, and their tables as plain Python values.

A tokenizer file is read once by the driver and shipped to tasks as text (a few
megabytes, fixed by the file), so executors need no copy of it on their disks.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from sys import getsizeof

#: Characters with Unicode's White_Space property, as a regular-expression class body.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """Content of tokenizer file ``name`` in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 upwards, in byte order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def parsed(spec: str) -> dict:
    """The tokenizer file as a dictionary, many times its length; callers keep only their own tables of it."""
    return json.loads(spec)


def token_bytes(token: str) -> bytes:
    """The bytes that a byte-level vocabulary string stands for."""
    table = {c: b for b, c in enumerate(byte_characters())}
    return bytes(table[c] for c in token)


class RecentValues(dict):
    """A memo of ``make(key)`` that takes at most about twice ``size`` bytes.

    A full generation becomes the old one, from which keys still in use are
    taken back, so frequent keys stay. Keys of more than ``longest`` characters hardly
    ever come back and aren't kept.
    """

    #: Bytes of a dictionary entry besides its key and value.
    ENTRY = 100

    def __init__(self, make, size: int = 16 << 20, longest: int = 100):
        super().__init__()
        self.make, self.size, self.longest, self.old, self.used = make, size, longest, {}, 0

    def __missing__(self, key):
        if len(key) > self.longest:
            return self.make(key)
        value = self.old.get(key)
        if value is None:
            value = self.make(key)
        if self.used >= self.size:
            self.old, self.used = dict(self), 0
            self.clear()
        self[key] = value
        self.used += getsizeof(key) + getsizeof(value) + self.ENTRY
        return value
