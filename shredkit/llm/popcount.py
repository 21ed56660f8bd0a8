"""Count, for each bit position, how many of many words have that bit set."""

from __future__ import annotations

import numpy as np


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """One count per bit of the unsigned integers ``words``.

    A carry-save adder turns three words of one weight into a sum word of that weight and a carry
    word of twice the weight, for all bit positions at once.  At most two words of each weight are
    left, and only their bits are counted one by one.
    """
    bits = np.arange(words.dtype.itemsize * 8, dtype=words.dtype)
    counts = np.zeros(len(bits), np.int64)
    weight = 0
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third : 2 * third], words[2 * third : 3 * third]
            either = a ^ b
            carries.append((a & b) | (either & c))
            words = np.concatenate([either ^ c, words[3 * third :]])
        counts += ((words[:, None] >> bits) & words.dtype.type(1)).sum(axis=0).astype(np.int64) << weight
        words = np.concatenate(carries) if carries else words[:0]
        weight += 1
    return counts
