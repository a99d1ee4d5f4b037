"""A minimal perfect hash over a fixed set of byte strings, built with the hash-and-displace algorithm."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from xxhash import xxh3_64_intdigest as seeded_hash


class PerfectHashMap:
    """A read-only map that stores n keys in exactly n slots and needs one comparison per lookup.

    The first hash selects a bucket. A multi-key bucket stores the seed of a second hash that maps its
    keys to free slots; a single-key bucket stores the key's slot directly, as its bitwise complement.
    """

    def __init__(self, items: Mapping[bytes, int]) -> None:
        if not items:
            raise ValueError("a perfect hash needs at least one key")
        self.size = len(items)
        self.keys: list[bytes | None] = [None] * self.size
        self._displacements = [0] * self.size
        buckets: dict[int, list[bytes]] = {}
        for key in items:
            buckets.setdefault(seeded_hash(key) % self.size, []).append(key)

        free_slots = (slot for slot in range(self.size) if self.keys[slot] is None)
        for bucket, keys in sorted(buckets.items(), key=lambda entry: -len(entry[1])):
            if len(keys) > 1:
                self._displacements[bucket], slots = self._displace(keys)
            else:
                slots = [next(free_slots)]
                self._displacements[bucket] = ~slots[0]
            for key, slot in zip(keys, slots, strict=True):
                self.keys[slot] = key
        self._values = [items[key] for key in self.keys]

    def _displace(self, keys: list[bytes]) -> tuple[int, list[int]]:
        """Return the first seed that maps ``keys`` to distinct free slots, along with those slots."""
        for seed in count(1):
            slots = [seeded_hash(key, seed) % self.size for key in keys]
            if len(set(slots)) == len(keys) and all(
                self.keys[slot] is None for slot in slots
            ):
                return seed, slots

    def get(self, key: bytes) -> int | None:
        """Return the value for ``key``, or None if it is not in the map."""
        displacement = self._displacements[seeded_hash(key) % self.size]
        slot = (
            ~displacement
            if displacement < 0
            else seeded_hash(key, displacement) % self.size
        )
        return self._values[slot] if self.keys[slot] == key else None
