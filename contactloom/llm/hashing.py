"""Vectorised 64-bit hashing of byte spans and n-grams. Hashes are deterministic across machines."""

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Spans up to this length use the vectorised path, eight bytes at a time. Longer spans are hashed individually.
SHORT_SPAN = 32
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# Minimum bucket count for a hash index. It fits in the CPU cache and keeps collisions rare in small indexes.
MIN_CELLS = 2**16


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    mixed = values >> 30
    mixed ^= values
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the high bits of each hash as an index into a table of ``2 ** bits`` buckets."""
    return (hashes >> (64 - bits)).view(np.int64)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` span."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = uint64_view[starts]
    hashes &= _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64
    hashes = mix64(hashes)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, SHORT_SPAN, 8):
        bytes_left = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
        )
        pending = pending[bytes_left > 8]
    long_spans = zip(starts[pending].tolist(), ends[pending].tolist())
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[start:end]) for start, end in long_spans),
        np.uint64,
    )
    return hashes


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a polynomial hash of the ``length`` values starting at each position, truncating windows at the end."""
    window_hashes = hashes.copy()
    for offset in range(1, length):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes[:-offset] += hashes[offset:]
    return window_hashes


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative 64-bit integer keys, returning the sorted keys and their stable ``argsort``.

    Each key's index is packed into its low bits, so a much faster plain sort can replace ``argsort``. If keys
    must be truncated to make room, a second sort may be needed, which is rare for hashes.
    """
    index_bits = len(keys).bit_length()
    dropped_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = keys.view(np.uint64) >> dropped_bits
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = packed.view(np.int64) & 2**index_bits - 1
    sorted_keys = (
        keys.take(order) if dropped_bits else (packed >> index_bits).view(keys.dtype)
    )
    if dropped_bits and (sorted_keys[1:] < sorted_keys[:-1]).any():
        fixup_order = np.argsort(sorted_keys, kind="stable")
        return sorted_keys[fixup_order], order[fixup_order]
    return sorted_keys, order


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable ``argsort`` of non-negative 64-bit integer keys."""
    return sort_keys(keys)[1]


def is_run_start(sorted_keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first key in each run of equal keys."""
    is_start = np.ones(len(sorted_keys), np.bool_)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_start[1:])
    return is_start


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each key's index into them. Keys must be non-negative 64-bit integers."""
    sorted_keys, order = sort_keys(keys)
    is_start = is_run_start(sorted_keys)
    codes = np.empty(len(keys), np.int64)
    codes[order] = np.cumsum(is_start) - 1
    return sorted_keys.compress(is_start), codes


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the integer values for each key."""
    distinct_keys, codes = np.unique(keys, return_inverse=True)
    return distinct_keys, np.bincount(codes, values, len(distinct_keys)).astype(
        np.int64
    )


class HashIndex:
    """A hash table with separate chaining, for vectorised lookups among distinct ``hashes``.

    The hashes are already uniformly distributed, so their low bits select the bucket.
    """

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = hashes
        # Index of the first hash in each bucket, and of the next hash in each chain, or -1 if there is none.
        self._firsts = np.full(
            max(2 ** (3 * len(hashes)).bit_length(), MIN_CELLS), -1, np.int32
        )
        self._nexts = np.empty(len(hashes), np.int32)
        pending = np.arange(len(hashes), dtype=np.int32)
        buckets = self._cells(hashes)
        while len(pending):
            self._nexts[pending] = self._firsts.take(buckets)
            self._firsts[buckets] = pending
            collisions = np.flatnonzero(self._firsts.take(buckets) != pending)
            pending = pending[collisions]
            buckets = buckets[collisions]

    def __len__(self) -> int:
        return len(self.hashes)

    def __reduce__(self) -> tuple:
        """Pickle only the hashes. The bucket table is larger, so it is rebuilt when unpickling."""
        return type(self), (self.hashes,)

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of each query hash, or -1 if it is not found."""
        indices = self._firsts.take(self._cells(queries)).astype(np.int64)
        if len(self):
            pending = np.flatnonzero((self.hashes[indices] != queries) & (indices >= 0))
            while len(pending):
                indices[pending] = candidates = self._nexts[indices[pending]].astype(
                    np.int64
                )
                pending = pending.compress(
                    (self.hashes[candidates] != queries[pending]) & (candidates >= 0)
                )
        return indices

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & len(self._firsts) - 1
