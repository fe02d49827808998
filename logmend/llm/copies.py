"""Telling near copies of a text from different texts that share many words.

A text's signature is ``VALUES`` MinHash values of its set of words, one byte
each.  Two texts are near copies when at least ``MIN_EQUAL`` of the values
agree, about four fifths of their words in common; sharing a line or a few
common words is not enough.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
from xxhash import xxh3_64_intdigest

VALUES, MIN_EQUAL = 64, 48
# Values looked up together; near copies agree in at least one such run of values
# with a probability above 0.999.
BAND = 4
FACTORS = np.random.default_rng(5).integers(0, 2**63, VALUES, np.uint64) * 2 + 1


def signature(words: Iterable[bytes | str]) -> bytes:
    """MinHash values of a set of words; all zero without words."""
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64)
    if not len(hashes):
        return bytes(VALUES)
    hashes ^= hashes >> np.uint64(32)
    least = np.array([(hashes * f).min() for f in FACTORS])
    return ((least * FACTORS[0]) >> np.uint64(56)).astype(np.uint8).tobytes()


def equal_values(one: bytes, others: list[bytes]) -> np.ndarray:
    """How many values of ``one`` agree with each of ``others``."""
    table = np.frombuffer(b"".join(others), np.uint8).reshape(-1, VALUES)
    return (table == np.frombuffer(one, np.uint8)).sum(1)


def different(signatures: Iterable[bytes], most: int) -> list[bytes]:
    """Up to ``most`` signatures of which no two are near copies."""
    found: list[bytes] = []
    for one in signatures:
        if len(found) == most:
            break
        if not found or equal_values(one, found).max() < MIN_EQUAL:
            found.append(one)
    return found


def without_copies(signatures: list[bytes]) -> list[int]:
    """Places in ``signatures`` that are no near copy of an earlier kept one."""
    kept, buckets = [], defaultdict(list)
    for at, one in enumerate(signatures):
        keys = [(i, one[i:i + BAND]) for i in range(0, VALUES, BAND)]
        near = list({signatures[k] for key in keys for k in buckets.get(key, ())})
        if not near or equal_values(one, near).max() < MIN_EQUAL:
            kept.append(at)
            for key in keys:
                buckets[key].append(at)
    return kept
