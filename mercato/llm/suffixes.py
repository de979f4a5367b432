"""Repeated strings of a set of short passages, found on the Burrows-Wheeler transform of all of them."""

from __future__ import annotations

import numpy as np

#: Symbols that fit into one integer of 63 bits; each is a byte or a separator.
PACKED, BITS = 7, 9


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of `symbols`, ordered by their first `depth` symbols.

    Each zero is a separator of its own, smaller than all other symbols and than later separators. The known
    prefix of the suffixes that are still tied doubles in every step.
    """
    n = len(symbols)
    padded = np.resize(symbols, n + PACKED)
    key, ended = np.zeros(n, np.int64), np.zeros(n, bool)
    for at in range(PACKED):
        key <<= BITS
        key += np.where(ended, 0, padded[at : at + n])
        ended |= padded[at : at + n] == 0
    order = np.argsort(key, kind="stable")
    first = np.append(True, np.diff(key[order]) != 0) | ended[order]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    known = PACKED
    while known < depth:
        tied = np.flatnonzero(~(first & np.append(first[1:], True)))
        if not len(tied):
            break
        suffixes = order[tied]
        key = rank[suffixes] * n + rank[(suffixes + known) % n]
        by_key = np.argsort(key, kind="stable")
        order[tied] = suffixes = suffixes[by_key]
        first[tied] = differs = np.append(True, np.diff(key[by_key]) != 0)
        rank[suffixes] = np.maximum.accumulate(np.where(differs, tied, 0))
        known *= 2
    return order


def repeated_starts(passages: list[bytes], length: int) -> np.ndarray:
    """For every byte of the joined passages, whether the string of `length` bytes from there also starts elsewhere.

    Strings do not cross passages. Intervals of suffixes with a common prefix are extended to the left on the
    transform, breadth first, so that the common prefixes of neighbouring suffixes come out by increasing
    length. The search stops at `length`: neighbours that are still together share at least that much.
    """
    sizes = np.array([len(passage) for passage in passages], np.int64)
    n = int(sizes.sum()) + len(sizes)
    text = np.ones(n, bool)
    text[np.cumsum(sizes + 1) - 1] = False
    symbols = np.zeros(n, np.int64)
    symbols[text] = np.frombuffer(b"".join(passages), np.uint8)
    symbols[text] += 1
    order = suffix_order(symbols, length)

    before = symbols[order - 1]
    by_symbol = np.argsort(before.astype(np.uint16), kind="stable")
    left = np.empty(n, np.int64)  # where the suffix that is longer by one symbol stands
    left[by_symbol] = np.arange(n)
    same = np.diff(before[by_symbol]) == 0
    previous, following = np.full(n, -1), np.full(n, n)  # nearest places with the same symbol before the suffix
    previous[by_symbol[1:][same]] = by_symbol[:-1][same]
    following[by_symbol[:-1][same]] = by_symbol[1:][same]

    counts = np.bincount(before, minlength=2)
    ends = np.cumsum(counts)
    used = np.flatnonzero(counts[1:]) + 1
    low = np.concatenate([np.arange(len(sizes)), ends[used - 1]])
    high = np.concatenate([np.arange(len(sizes)) + 1, ends[used]])
    parted = np.zeros(n + 1, bool)  # from the suffix before, within the prefix reached so far
    parted[0] = parted[high] = True
    for _ in range(1, length):
        width = high - low
        places = np.arange(width.sum()) + np.repeat(low - np.cumsum(width) + width, width)
        lows = np.sort(left[places[previous[places] < np.repeat(low, width)]])
        highs = np.sort(left[places[following[places] >= np.repeat(high, width)]]) + 1
        new = ~parted[highs]
        low, high = lows[new], highs[new]
        if not len(high):
            break
        parted[high] = True
    together = ~parted[:n]
    found = np.zeros(n, bool)
    found[order[together | np.append(together[1:], False)]] = True
    return found[text]
