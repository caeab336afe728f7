"""A cuckoo filter over 128-bit keys that numpy fills, empties and asks many keys at a time.

Every key has two buckets of four places and leaves a 32-bit fingerprint in one of them.  Unlike a Bloom filter it can
forget keys again, as long as only keys that are in it are taken out.
"""

from __future__ import annotations

import numpy as np

PLACES = 4
_MIX = np.uint64(0x9E3779B97F4A7C15)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """Of keys given as rows of two uint64; never 0, which marks a free place."""
    return np.maximum(keys[:, 1] >> np.uint64(32), 1).astype(np.uint32)


def other_bucket(bucket: np.ndarray, fingerprint: np.ndarray, mask: np.ndarray | int) -> np.ndarray:
    """The second bucket of a fingerprint; of the second one, the first again."""
    return bucket ^ ((fingerprint.astype(np.uint64) * _MIX >> np.uint64(20)).astype(np.int64) & mask)


def first_bucket(keys: np.ndarray, mask: np.ndarray | int) -> np.ndarray:
    return (keys[:, 0] & np.uint64(0x7FFFFFFFFFFFFFFF)).astype(np.int64) & mask


def build(keys: np.ndarray) -> np.ndarray:
    """A table of (buckets, PLACES) fingerprints that holds the given different keys."""
    buckets = 1 << max(2, int(np.ceil(np.log2(max(1, len(keys)) / PLACES / 0.8))))
    while True:
        table = np.zeros((buckets, PLACES), np.uint32)
        if insert(table, keys):
            return table
        buckets *= 2


def insert(table: np.ndarray, keys: np.ndarray) -> bool:
    """Add keys; False if the table is too full, which leaves it unusable (build a new one then)."""
    mask = len(table) - 1
    fingerprint, bucket = fingerprints(keys), first_bucket(keys, mask)
    random = np.random.default_rng(len(keys))
    for turn in range(500):
        if not len(fingerprint):
            return True
        # Fill the free places: the n-th newcomer of a bucket takes its n-th free place.
        order = np.argsort(bucket, kind="stable")
        fingerprint, bucket = fingerprint[order], bucket[order]
        rank = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
        free = table[bucket] == 0
        fits = rank < free.sum(1)
        place = (free.cumsum(1) == rank[:, None] + 1).argmax(1)
        table[bucket[fits], place[fits]] = fingerprint[fits]
        fingerprint, bucket = fingerprint[~fits], bucket[~fits]
        if turn % 2 == 0:  # those left over try their other bucket
            bucket = other_bucket(bucket, fingerprint, mask)
            continue
        # Then one newcomer of each bucket drives out a resident, which goes to its own other bucket.
        _, chosen = np.unique(bucket, return_index=True)
        place = random.integers(0, PLACES, len(chosen))
        driven = table[bucket[chosen], place]
        table[bucket[chosen], place] = fingerprint[chosen]
        fingerprint[chosen] = driven
        bucket[chosen] = other_bucket(bucket[chosen], driven, mask)
    return False


def remove(table: np.ndarray, keys: np.ndarray) -> None:
    """Take out keys that are in the table, one place for each."""
    mask = len(table) - 1
    fingerprint, bucket = fingerprints(keys), first_bucket(keys, mask)
    for f, one, two in zip(fingerprint, bucket, other_bucket(bucket, fingerprint, mask)):
        at = one if f in table[one] else two
        table[at, (table[at] == f).argmax()] = 0


def holds(table: np.ndarray, keys: np.ndarray, base: np.ndarray | int = 0, mask: np.ndarray | int | None = None) -> np.ndarray:
    """Whether each key may be in the table.

    With `base` and `mask` given for each key, the table is a row of several filters: the key's own one begins at
    bucket `base` and has `mask` + 1 buckets.
    """
    mask = len(table) - 1 if mask is None else mask
    fingerprint, bucket = fingerprints(keys), first_bucket(keys, mask)
    found = (table[base + bucket] == fingerprint[:, None]).any(1)
    return found | (table[base + other_bucket(bucket, fingerprint, mask)] == fingerprint[:, None]).any(1)
