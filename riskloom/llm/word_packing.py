"""Simple-8b coding: whole numbers packed into 64-bit words, as many to a word as their size allows.

The top four bits of a word are its selector. Selectors 1 to 14 say how many numbers share the
other 60 bits evenly. Selector 0 is an escape: the next word is one number of more than 60 bits.
Several sequences are packed at once; each starts with a new word, so each can be read alone.
"""

from __future__ import annotations

import numpy as np

# numbers in a word, by selector
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
PAYLOAD = 60


def pack(numbers: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words (uint64) of unsigned ``numbers``, and how many words end with each sequence.

    ``ends`` holds the position after the last number of every sequence; empty sequences take no word.
    """
    n = len(numbers)
    numbers = np.append(numbers.astype(np.uint64), np.zeros(PAYLOAD, np.uint64))
    stop = np.repeat(ends, np.diff(ends, prepend=0))
    selector = np.zeros(n, np.uint8)
    fits = at = np.arange(n)
    largest = numbers.max()
    # where a narrower selector fits, the wider ones do too; the next sequence may narrow the choice, but takes no part
    for s in range(len(COUNTS) - 1, 0, -1):
        limit = np.uint64(1 << PAYLOAD // int(COUNTS[s]))
        for k in range(COUNTS[s]) if largest >= limit else ():
            fits = fits[numbers[fits + k] < limit]
        selector[fits] = s
    following = np.minimum(at + np.maximum(COUNTS[selector], 1), stop).tolist()
    starts, position = [], 0
    while position < n:
        starts.append(position)
        position = following[position]
    starts = np.array(starts, np.int64)
    selector = selector[starts]
    place = np.cumsum(1 + (selector == 0)) - 1
    words = np.zeros(place[-1] + 1 if n else 0, np.uint64)
    words[place[selector == 0]] = numbers[starts[selector == 0]]
    for s in np.unique(selector[selector > 0]):
        first = starts[selector == s]
        width = PAYLOAD // int(COUNTS[s])
        word = np.zeros(len(first), np.uint64)
        for k in range(COUNTS[s]):
            word |= numbers[first + k] << np.uint64(k * width)
        held = stop[first] - first
        short = held < COUNTS[s]
        word[short] &= (np.uint64(1) << (held[short] * width).astype(np.uint64)) - np.uint64(1)
        word |= np.uint64(int(s) << PAYLOAD)
        words[place[selector == s]] = word
    return words, np.append(0, place + 1)[np.searchsorted(starts, ends)]


def unpack(words: np.ndarray, word_ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all sequences, one after another; ``lengths`` says how many each one has."""
    selector = (words >> np.uint64(PAYLOAD)).astype(np.int64)
    # a whole number never looks like an escape, since it has more than 60 bits
    whole = np.zeros(len(words), bool)
    whole[1:] = selector[:-1] == 0
    selector[whole] = 0
    held = np.where(whole, 1, COUNTS[selector])
    slots = np.append(0, np.cumsum(held))[word_ends]
    full = word_ends > np.append(0, word_ends[:-1])
    held[word_ends[full] - 1] -= (np.diff(slots, prepend=0) - lengths)[full]
    start = np.cumsum(held) - held
    numbers = np.empty(int(lengths.sum()), np.uint64)
    numbers[start[whole]] = words[whole]
    for s in np.unique(selector[selector > 0]):
        of = np.flatnonzero(selector == s)
        width = PAYLOAD // int(COUNTS[s])
        for k in range(COUNTS[s]):
            own = of[held[of] > k]
            numbers[start[own] + k] = words[own] >> np.uint64(k * width) & np.uint64((1 << width) - 1)
    return numbers
