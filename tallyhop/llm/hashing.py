"""Vectorised hashes of words, character n-grams and content-defined chunks.

All functions work on one text at a time and in blocks, so their memory does
not grow with the length of a text beyond its hashes.
"""

from __future__ import annotations

import functools
import re

import numpy as np

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE_BYTES = re.compile(rb"[\x09-\x0d\x20]")
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
_GRAM_FACTORS = np.random.default_rng(11).integers(1, 2**31, 16, dtype=np.uint32) | np.uint32(1)


@functools.lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, pow(_BASE, -1, 2**64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly over all 64 bits (a bijection)."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def _prefix_sums(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers(1 << max(12, len(block).bit_length()))
    sums = np.zeros(len(block) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[block] * up[: len(block)], out=sums[1:])
    return sums, down


def _word_blocks(data: bytes):
    start = 0
    while start < len(data):
        end = start + _BLOCK
        if end < len(data):
            gap = _SPACE_BYTES.search(data, end)
            end = gap.start() if gap else len(data)
        yield np.frombuffer(data, np.uint8, min(end, len(data)) - start, start)
        start = end


def word_hashes(data: bytes) -> np.ndarray:
    """64-bit hashes of the words of ``data``, in order; ASCII white space parts words."""
    parts = [np.empty(0, np.uint64)]
    for block in _word_blocks(data):
        inside = np.zeros(len(block) + 2, dtype=np.int8)
        inside[1:-1] = ~_IS_SPACE[block]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sums, down = _prefix_sums(block)
        parts.append(mix((sums[ends] - sums[starts]) * down[starts]))
    return np.concatenate(parts)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    total = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        total = mix(total) + words[k : len(words) - size + 1 + k]
    return mix(total)


def distinct_grams(text: str, orders: tuple[int, ...], bits: int) -> np.ndarray:
    """Distinct hash buckets (``2**bits`` of them) of the character n-grams of ``text``.

    One space stands before and after the text, so that first and last words
    look like any other word.
    """
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    seen = np.zeros(1 << bits, dtype=bool)
    for start in range(0, len(codes), _BLOCK):
        for n in orders:
            block = codes[start : start + _BLOCK + n - 1]
            if len(block) < n:
                continue
            total = np.full(len(block) - n + 1, n, dtype=np.uint32)
            for k in range(n):
                total += block[k : len(block) - n + 1 + k] * _GRAM_FACTORS[k]
            total ^= total >> np.uint32(15)
            seen[(total * np.uint32(0x85EBCA6B)) >> np.uint32(32 - bits)] = True
    return np.flatnonzero(seen).astype(np.int32)


def chunk_ends(data: bytes, bits: int, least: int, most: int, window: int = 48) -> list[int]:
    """End positions of the content-defined chunks of ``data``.

    A chunk ends where the rolling hash of the last ``window`` bytes has
    ``bits`` leading zeros, so equal passages are cut alike wherever they
    stand. Chunks have ``least`` to ``most`` bytes (the last may be shorter);
    empty data is one empty chunk.
    """
    ends, last = [], 0
    found: list[int] = []
    for start in range(0, len(data), _BLOCK):
        block = np.frombuffer(data, np.uint8)[start : start + _BLOCK + window - 1]
        if len(block) < window:
            break
        sums, down = _prefix_sums(block)
        rolling = (sums[window:] - sums[:-window]) * down[: len(block) - window + 1]
        found += (np.flatnonzero(rolling >> np.uint64(64 - bits) == 0) + (start + window)).tolist()
    for end in [*found, len(data)]:
        while end - last > most:
            last += most
            ends.append(last)
        if end - last >= least:
            last = end
            ends.append(end)
    if not ends or ends[-1] < len(data):
        ends.append(len(data))
    return ends
