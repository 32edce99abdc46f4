"""A double-array trie (Aoe, 1989) with vectorized prefix search from many start positions."""

from collections import defaultdict
from collections.abc import Mapping

import numpy as np

NOT_FOUND = -1


class DoubleArrayTrie:
    """Maps byte strings to non-negative integers.

    A byte transitions from `node` to `child = base[node] + byte` if `check[child] == node`.
    """

    def __init__(self, entries: Mapping[bytes, int]):
        child_labels = defaultdict(set)
        for key in entries:
            for length, byte in enumerate(key):
                child_labels[key[:length]].add(byte)

        nodes = {b"": 0}
        bases = {}
        occupied = bytearray(b"\1")
        start_by_fanout = defaultdict(int)
        for prefix in sorted(child_labels):
            labels = sorted(child_labels[prefix])
            # Skip gaps that already failed to fit a node with the same number of children.
            bases[prefix] = base = _allocate_base(
                occupied, labels, start_by_fanout[len(labels)]
            )
            start_by_fanout[len(labels)] = base + labels[0]
            nodes.update({prefix + bytes([label]): base + label for label in labels})

        self.base, self.check, self.value = np.full(
            (3, len(occupied) + 256), NOT_FOUND, np.int32
        )
        for prefix, node in nodes.items():
            self.base[node] = bases.get(prefix, 0)
            self.check[node] = nodes[prefix[:-1]] if prefix else NOT_FOUND
            self.value[node] = entries.get(prefix, NOT_FOUND)

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Find all keys in `data` that begin at one of `starts` and end at or before its limit.

        Returns an array with three rows: match starts, match ends and values.
        """
        results = [np.empty((3, 0), starts.dtype)]
        nodes, length = np.zeros(len(starts), np.int32), 0
        while len(starts):
            children = self.base[nodes] + data[starts + length]
            length += 1
            exists = self.check[children] == nodes
            values = self.value[children]
            matched = np.flatnonzero(exists & (values != NOT_FOUND))
            results.append(
                np.stack([starts[matched], starts[matched] + length, values[matched]])
            )
            active = np.flatnonzero(exists & (starts + length < limits))
            starts = starts[active]
            limits = limits[active]
            nodes = children[active]
        return np.hstack(results)


def _allocate_base(occupied: bytearray, labels: list[int], slot: int) -> int:
    """Reserve slots for `labels`, the first at or after `slot`, and return their base."""
    slot = max(slot, labels[0])
    while True:
        occupied.extend(bytes(max(slot + 256 - len(occupied), 0)))
        base = slot - labels[0]
        if not occupied[slot] and not any(occupied[base + label] for label in labels):
            for label in labels:
                occupied[base + label] = 1
            return base
        slot = max(occupied.find(0, slot + 1), slot + 1)
