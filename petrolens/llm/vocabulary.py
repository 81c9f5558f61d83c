"""Byte-level BPE vocabularies in tiktoken's rank format, and their pre-tokens."""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
import tiktoken

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# The split pattern published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A run of white space as long as the library still encodes within a text.
_LONG_SPACE = regex.compile(r"(?<!\s)\s{100000}")

SPACE, LETTER, NUMBER, OTHER = range(4)


def vocabulary_bytes(path: str | None = None) -> bytes:
    """The rank file at ``path``, or the multilingual one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def ranks_of(ranks: bytes) -> dict[bytes, int]:
    """Token bytes with their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}


@lru_cache(maxsize=2)
def encoding_of(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks_of(ranks), special_tokens={})


@lru_cache(maxsize=2)
def piece_encoding_of(ranks: bytes) -> tiktoken.Encoding:
    """An encoding for single pre-tokens, which it never splits.

    The pattern of ``encoding_of`` steps back through white space and fails on runs of about a million blanks."""
    return tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks_of(ranks), special_tokens={})


@lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes end to end, and where each id's bytes start (one more for the end)."""
    by_id = {i: token for token, i in ranks_of(ranks).items()}
    tokens = [by_id.get(i, b"") for i in range(max(by_id, default=-1) + 1)]
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for low in range(0, len(kinds), 0x1000):
        some = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "\0" for c in range(low, low + 0x1000))
        for kind, pattern in ((SPACE, r"\p{White_Space}+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
            for match in regex.finditer(pattern, some):
                kinds[low + match.start():low + match.end()] = kind
    return kinds


def _next_is(points: np.ndarray, at: np.ndarray, room: np.ndarray, letters: str) -> np.ndarray:
    """Whether ``letters`` follow the places ``at``, within ``room`` code points."""
    found = room >= len(letters)
    for k, letter in enumerate(letters, 1):
        found = found & (points[np.minimum(at + k, len(points) - 1)] == ord(letter))
    return found


def pre_tokens(data: bytes, bounds: np.ndarray) -> np.ndarray:
    """Byte positions where the pre-tokens of several texts start; ``bounds`` parts the texts.

    Cuts as ``PATTERN`` does: where the kind of character changes, with one
    blank drawn to the word behind it and a few English endings kept whole."""
    points = np.frombuffer(data.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    if not len(points):
        return np.empty(0, np.int64)
    sizes = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
    place = np.append(0, np.cumsum(sizes))
    opening = np.searchsorted(place, bounds)
    kinds = _kinds()[points]
    n = len(points)

    first = np.zeros(n + 1, dtype=bool)  # of a text; the end of the last one too
    first[opening] = True
    starts = first[:-1].copy()
    starts[1:] |= kinds[1:] != kinds[:-1]
    # The last of several spaces before a word stands alone, or leads the word if it is a blank.
    last_space = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~first[1:-1])
    starts[last_space] = True
    starts[last_space[points[last_space] == ord(" ")] + 1] = False
    # 's and its like stay whole where the apostrophe opens a pre-token.
    marks = np.flatnonzero((points == ord("'")) & starts)
    room = opening[np.searchsorted(opening, marks, side="right")] - marks - 1
    taken = np.zeros(len(marks), np.int64)
    for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
        taken[_next_is(points, marks, room, ending)] = len(ending)
    marks, taken = marks[taken > 0], taken[taken > 0]
    starts[marks + 1] = False
    after = marks + taken + 1
    starts[after[after < n]] = True
    # A blank before a word leads it, so the cut is before the blank alone.
    led = after[after < n]
    led = led[(points[led - 1] == ord(" ")) & (kinds[led] != SPACE)]
    starts[led] = False
    return place[:-1][starts]


def encode_text(text: str, ranks: bytes) -> list[int]:
    """The ids of a whole text, however long its runs of white space."""
    if len(text) < 100_000 or not _LONG_SPACE.search(text):
        return encoding_of(ranks).encode_ordinary(text)
    data, encode = text.encode(), piece_encoding_of(ranks).encode_ordinary
    starts = pre_tokens(data, np.array([0, len(data)])).tolist()
    return list(chain.from_iterable(encode(data[a:b].decode()) for a, b in zip(starts, [*starts[1:], len(data)])))
