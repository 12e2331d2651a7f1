"""Words of UTF-8 text as numpy arrays: their places and 64-bit hashes, with no Python object per word.

A text is first folded: one byte table lower-cases letters where wanted and turns every separator into a
blank. After that, words are the runs of other bytes, whatever the rule was. Hashes depend only on a word's
bytes, so every executor computes the same ones.
"""

from __future__ import annotations

import numpy as np

BLANK = 0x20
WHITE_SPACE = b" \t\n\v\f\r"
PIECE_BYTES = 1 << 18


def _fold_table(separators: bytes, lower: bool) -> bytes:
    table = bytearray(range(256))
    if lower:
        table[ord("A") : ord("Z") + 1] = b"abcdefghijklmnopqrstuvwxyz"
    for byte in separators:
        table[byte] = BLANK
    return bytes(table)


#: Words between white space, as written.
AS_WRITTEN = _fold_table(WHITE_SPACE, lower=False)
#: Words between white space, with A-Z in lower case.
LOWER_CASE = _fold_table(WHITE_SPACE, lower=True)
#: Runs of letters, digits and all characters beyond ASCII, with A-Z in lower case.
LETTERS_DIGITS = _fold_table(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)
#: The whole text, with A-Z in lower case.
ONLY_LOWERED = _fold_table(b"", lower=True)

_random = np.random.default_rng(20_240_229)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_WINDOW_BASE = np.uint64(0xD6E8FEB86659FD93)


def fold(text: str | None, table: bytes) -> bytes:
    """The text's bytes under a fold table; empty for None."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass").translate(table)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that order and low bits look random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: int, length: int) -> np.ndarray:
    factors = np.full(length, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


_powers = {"up": _power_table(_BASE, 1 << 12), "down": _power_table(_INVERSE, 1 << 12)}


def _powers_to(length: int) -> tuple[np.ndarray, np.ndarray]:
    if length > len(_powers["up"]):
        size = 1 << length.bit_length()
        _powers.update(up=_power_table(_BASE, size), down=_power_table(_INVERSE, size))
    return _powers["up"], _powers["down"]


def _piece_hashes(folded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = np.zeros(len(folded) + 2, np.int8)
    np.not_equal(folded, BLANK, out=inside[1:-1].view(bool))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers_to(len(folded))
    sums = np.zeros(len(folded) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[folded] * up[: len(folded)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts, ends


def word_hashes(folded: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word of a folded text.

    A long text is worked through in pieces cut at blanks, so working memory stays near one piece.
    """
    data = np.frombuffer(folded, np.uint8)
    if len(data) <= PIECE_BYTES:
        return _piece_hashes(data)
    parts, at = [], 0
    while at < len(data):
        cut = len(data) if at + PIECE_BYTES >= len(data) else folded.find(b" ", at + PIECE_BYTES)
        cut = len(data) if cut < 0 else cut
        hashes, starts, ends = _piece_hashes(data[at:cut])
        parts.append((hashes, starts + at, ends + at))
        at = cut
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` consecutive words, by its first word; empty if there are fewer words."""
    count = len(hashes) - length + 1
    if count <= 0:
        return hashes[:0]
    total = hashes[:count].copy()
    for step in range(1, length):
        total *= _WINDOW_BASE
        total += hashes[step : step + count]
    return mix(total)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    ordered = np.sort(hashes)
    return ordered[np.concatenate((np.ones(1, bool), ordered[1:] != ordered[:-1]))] if len(ordered) else ordered


def sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every `length` consecutive values."""
    span = 1
    while span < length:
        step = min(span, length - span)
        values = np.minimum(values[: len(values) - step], values[step:])
        span += step
    return values


def covered(starts: np.ndarray, ends: np.ndarray, words: int) -> np.ndarray:
    """Marks the words, out of so many, that lie in any of the half-open spans."""
    change = np.zeros(words + 1, np.int64)
    np.add.at(change, starts, 1)
    np.subtract.at(change, ends, 1)
    return np.cumsum(change[:-1]) > 0
