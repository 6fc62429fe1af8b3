"""Task-local shingling and b-bit MinHash signatures (Li and König, "b-Bit Minwise Hashing", 2010)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The odd integer nearest to 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SHINGLES_PER_BATCH = 512


def _update_hashes(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one more value into each running hash."""
    mixed = (state ^ values) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's word shingles, after ASCII lowercasing.

    A text with fewer than `shingle_words` words becomes a single shingle. A null or blank text has no shingles.
    """
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(tokens).to_numpy() > 0
    tokens = tokens.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, tokens.dictionary.to_pylist()), np.uint64
    )
    hashes = hashes[tokens.indices.to_numpy()[is_word]]
    for start, stop in pairwise(
        np.append(0, np.cumsum(is_word))[token_lists.offsets.to_numpy()].tolist()
    ):
        length = min(shingle_words, stop - start)
        shingles = np.zeros(stop - start - length + 1 if length else 0, np.uint64)
        for offset in range(start, start + length):
            shingles = _update_hashes(shingles, hashes[offset : offset + len(shingles)])
        shingles.sort()
        yield np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


@dataclass(frozen=True)
class MinHash:
    """b-bit MinHash with `bands` * `rows` hash functions. A signature stores the low `bits` bits of each minimum.

    With the defaults, a signature is 40 bytes, and about three in a million pairs with similarity 0.8 share no band.
    """

    bands: int = 32
    rows: int = 5
    bits: int = 2
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or min(self.bands, self.rows) < 1:
            raise ValueError("bits must be 1, 2, 4 or 8, and bands and rows positive")

    @property
    def hashes(self) -> int:
        return self.bands * self.rows

    def minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's minimum product per odd multiplier. The high 32 bits are the minimum multiply-shift hash."""
        seeds = (
            xxhash.xxh3_64_intdigest(str(index).encode(), self.seed) | 1
            for index in range(self.hashes)
        )
        multipliers = np.fromiter(seeds, np.uint64)[:, None]
        minima = np.full((len(shingle_sets), self.hashes), np.iinfo(np.uint64).max)
        for set_minima, shingles in zip(minima, shingle_sets):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                np.minimum(
                    set_minima,
                    (multipliers * shingles[start : start + _SHINGLES_PER_BATCH]).min(
                        axis=1
                    ),
                    out=set_minima,
                )
        return minima

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band. Uses the full minima, since unrelated texts would collide on a few bits."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            keys = _update_hashes(keys, minima[:, row :: self.rows])
        return keys

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of each 32-bit minimum into 64-bit words."""
        fields_per_word = 64 // self.bits
        low_bits = np.pad(
            (minima >> np.uint64(32)) & np.uint64(2**self.bits - 1),
            [(0, 0), (0, -self.hashes % fields_per_word)],
        )
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return np.bitwise_or.reduce(
            low_bits.reshape(len(low_bits), -1, fields_per_word) << shifts, axis=2
        )

    def similarity(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate Jaccard similarities from the fraction of matching fields, corrected for random collisions."""
        diff_bits = signature ^ other_signatures
        for shift in (1, 2, 4)[: self.bits.bit_length() - 1]:
            diff_bits |= diff_bits >> np.uint64(shift)
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        match_rate = (
            1 - np.bitwise_count(diff_bits & low_bit_mask).sum(axis=-1) / self.hashes
        )
        collision_prob = 2.0**-self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def standard_error(self, similarity: float) -> float:
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * similarity
        return (match_prob * (1 - match_prob) / self.hashes) ** 0.5 / (
            1 - collision_prob
        )
