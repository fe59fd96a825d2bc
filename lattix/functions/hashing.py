"""Seeded uniform numbers that do not depend on partitioning or row order."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296.0


def seeded_uniform(id_col: Column, seed: int | Column = 0) -> Column:
    """u in [0, 1): first 8 hex digits of md5('<seed>:<id>') over 2^32.

    Equal ids get equal numbers, so copies of a row always agree.
    """
    seed = seed if isinstance(seed, Column) else F.lit(seed)
    text = F.concat(seed.cast("string"), F.lit(":"), id_col.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint").cast("double") / F.lit(_TWO_32)


_TURNS = [n for turns in ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21)) for n in turns * 4]
_ADDED = [int(abs(np.sin(i + 1)) * _TWO_32) for i in range(64)]
_PLACES = [(k * i + b) % 16 for k, b in ((1, 0), (5, 1), (3, 5), (7, 0)) for i in range(16)]
_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)


def seeded_numbers(ids: np.ndarray, seeds: range):
    """For each seed the numbers of whole-numbered ids: ``seeded_uniform`` times 2^32, as whole numbers.

    Many seeds are asked for each id, so md5 runs on all ids at once.
    """
    texts = ids.astype("S20")
    sizes, letters = np.char.str_len(texts), texts.view(np.uint8).reshape(len(ids), 20)
    blocks: dict[int, np.ndarray] = {}
    for seed in seeds:
        lead = f"{seed}:".encode()
        if len(lead) not in blocks:
            block = np.zeros((len(ids), 64), np.uint8)
            block[:, len(lead) : len(lead) + 20] = letters
            block[np.arange(len(ids)), len(lead) + sizes] = 0x80
            block[:, 56:].view("<u8")[:, 0] = 8 * (len(lead) + sizes)
            blocks[len(lead)] = np.ascontiguousarray(block.view("<u4").T)
        words = list(blocks[len(lead)])
        for n, first in enumerate(np.frombuffer(lead.ljust(-(-len(lead) // 4) * 4, b"\0"), "<u4")):
            words[n] = words[n] | first
        yield _first_word(words, [n < -(-(len(lead) + 21) // 4) or n == 14 for n in range(16)])


def _first_word(words: list[np.ndarray], filled: list[bool]) -> np.ndarray:
    """The first 32 bits of the md5 of one block per column, in the order in which they are written."""
    a, b, c, d = (np.full(len(words[0]), x, np.uint32) for x in _START)
    mixed, turned = np.empty_like(a), np.empty_like(a)
    # The last three steps do not touch the first word.
    for i in range(61):
        if i < 16:
            np.bitwise_xor(c, d, out=mixed)
            mixed &= b
            mixed ^= d
        elif i < 32:
            np.bitwise_xor(b, c, out=mixed)
            mixed &= d
            mixed ^= c
        elif i < 48:
            np.bitwise_xor(b, c, out=mixed)
            mixed ^= d
        else:
            np.invert(d, out=mixed)
            mixed |= b
            mixed ^= c
        a += mixed
        a += np.uint32(_ADDED[i])
        if filled[_PLACES[i]]:
            a += words[_PLACES[i]]
        np.left_shift(a, np.uint32(_TURNS[i]), out=turned)
        a >>= np.uint32(32 - _TURNS[i])
        a |= turned
        a += b
        a, b, c, d = d, a, b, c
    b += np.uint32(_START[0])
    return b.byteswap()
