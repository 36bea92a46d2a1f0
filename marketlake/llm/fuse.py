"""Static three-way binary fuse filters: about 9 bits a key, no false negatives."""

from __future__ import annotations

import numpy as np

from .words import mix

HEADER = 3  # seed, segment length, slots a first hash can fall in


def _slots(keys: np.ndarray, seed: int, segment: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of each key, in neighbouring segments, and its 8-bit fingerprint."""
    h = mix(keys + mix(np.array([seed + 1]))[0])
    first = ((h >> np.uint64(32)) * np.uint64(reach) >> np.uint64(32)).astype(np.int64)
    inner = segment - 1
    second = (first + segment) ^ (h >> np.uint64(18) & np.uint64(inner)).astype(np.int64)
    third = (first + 2 * segment) ^ (h & np.uint64(inner)).astype(np.int64)
    return np.stack([first, second, third]), (mix(h) >> np.uint64(56)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """Filter of distinct 64-bit keys.

    Keys that alone fill a slot are peeled off in rounds until none is left; going back
    through the rounds, each key's free slot is set so that its three slots combine to
    its fingerprint. A seed under which some keys cannot be peeled is replaced.
    """
    keys = np.unique(keys.astype(np.uint64))
    n = max(2, len(keys))
    segment = 1 << max(2, int(np.log(n) / np.log(3.33) + 2.25))
    factor = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
    reach = max(1, -(-int(n * factor) // segment) - 2) * segment
    for seed in range(1000):
        slots, prints = _slots(keys, seed, segment, reach)
        size = reach + 2 * segment
        load = np.bincount(slots.ravel(), minlength=size)
        owner = np.bincount(slots.ravel(), weights=np.tile(np.arange(len(keys)), 3), minlength=size).astype(np.int64)
        rounds, peeled, single = [], 0, np.flatnonzero(load == 1)
        while len(single):
            own, at = np.unique(owner[single], return_index=True)
            rounds.append((own, single[at]))
            peeled += len(own)
            touched = slots[:, own]
            np.subtract.at(load, touched, 1)
            np.subtract.at(owner, touched, np.broadcast_to(own, touched.shape))
            single = np.unique(touched)
            single = single[load[single] == 1]
        if peeled == len(keys):
            table = np.zeros(size, dtype=np.uint8)
            for own, free in reversed(rounds):
                a, b, c = table[slots[:, own]]
                table[free] = prints[own] ^ a ^ b ^ c
            return np.array([seed, segment, reach], dtype="<i8").tobytes() + table.tobytes()
    raise ValueError("no seed gives a filter for these keys")


def may_contain(packed: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key whether it may be in the filter; always true for keys that are."""
    seed, segment, reach = np.frombuffer(packed, dtype="<i8", count=HEADER).tolist()
    table = np.frombuffer(packed, dtype=np.uint8, offset=8 * HEADER)
    slots, prints = _slots(keys.astype(np.uint64), seed, segment, reach)
    a, b, c = table[slots]
    return (a ^ b ^ c) == prints
