"""Minimal perfect hashing: distinct numbers to places 0 .. n - 1 in about four bits each.

Keys are split into shards, which tasks build on their own. Within a shard every
key claims a slot among about twice as many as there are keys; a slot that one
key claims is set, and keys that collide try again among fewer slots. A key's
place is the number of slots set before its own, over all shards and tries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.llm.texts import mixed

SHARD_KEYS = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SHARD = "sizes array<bigint>, bits binary, keys binary"


def _slots(keys: np.ndarray, attempt: int, sizes: np.ndarray | int) -> np.ndarray:
    salted = mixed(keys.astype(np.uint64) * _STEP + np.uint64(attempt + 1))
    return (salted % np.asarray(sizes, np.uint64)).astype(np.int64)


def place(keys: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """(slots of every try, their bits as bytes, keys in the order of their places) of distinct keys."""
    left, sizes, bits, placed = keys, [], [], []
    while len(left):
        size = -(-2 * len(left) // 64) * 64
        slot = _slots(left, len(sizes), size)
        alone = np.bincount(slot, minlength=size) == 1
        sizes.append(size)
        bits.append(np.packbits(alone, bitorder="little"))
        found = alone[slot]
        placed.append(left[found][np.argsort(slot[found])])
        left = left[~found]
    return sizes, np.concatenate([*bits, np.zeros(0, np.uint8)]), np.concatenate([*placed, np.zeros(0, np.int64)])


@dataclass
class PerfectHash:
    """The slots of all shards in a row; ``keys`` are kept to tell unknown ones apart."""

    bits: np.ndarray
    before: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray

    @classmethod
    def over(cls, shards: Iterable[tuple[list[int], bytes, bytes]]) -> PerfectHash:
        """Put the results of :func:`place` together, in the order of the shards."""
        shards = list(shards)
        tries = max((len(s) for s, _, _ in shards), default=0)
        sizes = np.array([[*s, *[0] * (tries - len(s))] for s, _, _ in shards], np.int64).reshape(len(shards), tries)
        starts = np.concatenate([[0], np.cumsum(sizes)])[:-1].reshape(sizes.shape)
        bits = np.frombuffer(b"".join(b for _, b, _ in shards), np.uint64)
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
        return cls(bits, before, starts, sizes, np.frombuffer(b"".join(k for _, _, k in shards), np.int64))

    def __len__(self) -> int:
        return len(self.keys)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of every key, -1 for keys that the hash was not built for."""
        out = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for attempt in range(self.sizes.shape[1] if len(self) else 0):
            shard = keys[left] % len(self.sizes)
            size = self.sizes[shard, attempt]
            left, shard, size = left[size > 0], shard[size > 0], size[size > 0]
            slot = self.starts[shard, attempt] + _slots(keys[left], attempt, size)
            word, bit = self.bits[slot >> 6], (slot & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = self.before[slot[hit] >> 6] + lower[hit]
            left = left[~hit]
        known = out >= 0
        known[known] = self.keys[out[known]] == keys[known]
        return np.where(known, out, -1)


def build(keys: DataFrame, count: int) -> PerfectHash:
    """The hash of the distinct, non-negative numbers in the only column of ``keys``, of which there are ``count``.

    It comes to the driver whole, at about 8.5 bytes a key; callers bound the count.
    """
    shards = max(1, -(-count // SHARD_KEYS))

    def one(number: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, bits, placed = place(np.concatenate([b.column("key").to_numpy() for b in batches]))
        yield pa.RecordBatch.from_pylist([{"shard": number[0].as_py(), "sizes": sizes, "bits": bits.tobytes(), "keys": placed.tobytes()}])

    built = keys.toDF("key").withColumn("shard", F.col("key") % shards).groupBy("shard").applyInArrow(one, f"shard bigint, {_SHARD}").collect()
    by_shard = {r["shard"]: (r["sizes"], r["bits"], r["keys"]) for r in built}
    return PerfectHash.over(by_shard.get(s, ([], b"", b"")) for s in range(shards))
