"""A hash-and-displace minimal perfect hash function that maps n keys to slots 0 to n - 1.

Keys are hashed into buckets of two keys on average, and each bucket stores one *pilot*. Larger
buckets are placed first, while most slots are free, by trying pilots until all their keys map to
free slots. A single-key bucket takes any remaining slot, which is encoded directly as a negative
pilot. Each key is represented by the two halves of a 128-bit hash.
"""

from itertools import count

import numpy as np

from chargebook.llm.words import mix64, sizes_to_offsets

PILOT_TYPE = np.dtype("<i4")

_KEYS_PER_BUCKET = 2


def n_buckets(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``n_keys`` keys."""
    return n_keys // _KEYS_PER_BUCKET + 1


def bucket_of(hashes: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's bucket, which is its index into the pilot array."""
    return (hashes[..., 0] % np.uint64(n_buckets(n_keys))).astype(np.int64)


def slot_of(hashes: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. Unknown keys map to an arbitrary slot."""
    displaced = mix64(hashes[..., 0] ^ mix64(hashes[..., 1] + pilots.astype(np.uint64)))
    return np.where(
        pilots < 0, -1 - pilots, (displaced % np.uint64(n_keys)).astype(np.int64)
    )


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find pilots that map every key to a unique slot."""
    n_keys = len(hashes)
    if len(np.unique(hashes, axis=0)) < n_keys:
        raise ValueError("The keys of a perfect hash function must be distinct.")
    buckets = bucket_of(hashes, n_keys)
    sizes = np.bincount(buckets, minlength=n_buckets(n_keys))
    sorted_hashes = hashes[np.argsort(buckets)]
    offsets = sizes_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT_TYPE)
    is_occupied = np.zeros(n_keys, bool)

    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        for pilot in count():
            if not len(pending):
                break
            keys = sorted_hashes[offsets[pending, None] + np.arange(size)]
            slots = slot_of(keys, np.array([pilot]), n_keys)
            _, inverse, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            has_collision = slot_counts[inverse].reshape(slots.shape) > 1
            can_place = ~(is_occupied[slots] | has_collision).any(axis=1)
            pilots[pending[can_place]], is_occupied[slots[can_place]] = pilot, True
            pending = pending[~can_place]
    pilots[sizes == 1] = -1 - np.flatnonzero(~is_occupied)
    return pilots
