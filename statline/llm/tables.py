"""Lookup tables over whole arrays: integer keys, and all tokens that start at each byte."""

from __future__ import annotations

import numpy as np


class IntMap:
    """Maps non-negative integer keys to integers, for whole arrays of keys at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int) -> None:
        self.missing = missing
        self._levels = []
        keys, values = np.asarray(keys, np.int64), np.asarray(values, np.int64)
        multiplier = 0x9E3779B97F4A7C15
        while len(keys):
            # Keys whose slot is taken go to the next, smaller level.
            shift = np.uint64(64 - max(4, int(len(keys) * 3).bit_length()))
            slots = np.full(1 << (64 - int(shift)), -1)
            stored = np.full(len(slots), missing)
            at = (keys.astype(np.uint64) * np.uint64(multiplier)) >> shift
            slot, first = np.unique(at, return_index=True)
            slots[slot], stored[slot] = keys[first], values[first]
            self._levels.append((np.uint64(multiplier), shift, slots, stored))
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, values = keys[rest], values[rest]
            multiplier = multiplier * 0xBF58476D1CE4E5B9 % 2**64 | 1

    def get(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), self.missing)
        unsigned = keys.astype(np.uint64)
        for multiplier, shift, slots, stored in self._levels:
            at = (unsigned * multiplier) >> shift
            np.copyto(found, stored[at], where=slots[at] == keys)
        return found


class Trie:
    """All tokens of a vocabulary, matched at every position of a byte buffer at once."""

    def __init__(self, tokens: list[tuple[bytes, int]]) -> None:
        nodes = {b"": 0}
        keys, values = [], []
        for token, _ in tokens:
            for end in range(1, len(token) + 1):
                if token[:end] not in nodes:
                    nodes[token[:end]] = len(nodes)
                    keys.append(nodes[token[: end - 1]] * 256 + token[end - 1])
                    values.append(nodes[token[:end]])
        self._next = IntMap(np.array(keys), np.array(values), -1)
        self._first = self._next.get(np.arange(256))
        self._token = np.full(len(nodes), -1)
        for token, i in tokens:
            self._token[nodes[token]] = i

    def matches(self, data: np.ndarray):
        """Yield (length, starts, token ids) for length 1, 2, ... until no token is that long."""
        start = np.arange(len(data))
        node = self._first[data]
        length = 1
        while True:
            live = node >= 0
            start, node = start[live], node[live]
            if not len(start):
                return
            token = self._token[node]
            known = token >= 0
            yield length, start[known], token[known]
            inside = start + length < len(data)
            start, node = start[inside], node[inside]
            node = self._next.get(node * 256 + data[start + length])
            length += 1
