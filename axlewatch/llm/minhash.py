"""MinHash signatures of shingle sets, stored only as LSH band keys and an odd sketch.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per sample. Samples that two documents share
cancel in the XOR of their sketches, so its population count measures only the samples that differ. At high
similarity, where it matters, this makes 64 bytes nearly as precise as the full signature.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewatch.llm.words import (
    Words,
    iter_chunks,
    distinct,
    lengths_to_offsets,
    splitmix64_finalize,
)

_SHINGLES_PER_BATCH = 1024
_SKETCH_MARGIN_DEVIATIONS = 6
_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are near duplicates if their sets of word shingles have a Jaccard similarity of ``percent`` or more.

    ``miss_chance`` bounds the LSH false negative rate at that threshold; the rate is lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    samples: int = 256
    sketch_longs: int = 8
    miss_chance: float = 1e-6

    def banding(self) -> tuple[int, int]:
        """Return the number of bands and samples per band, using the widest bands that satisfy ``miss_chance``."""
        for band_width in range(self.samples, 0, -1):
            for n_bands in range(1, self.samples // band_width + 1):
                if (
                    0
                    <= (1 - (self.percent / 100) ** band_width) ** n_bands
                    <= self.miss_chance
                    and self.percent <= 100
                ):
                    return n_bands, band_width
        raise ValueError(
            f"{self.samples} samples cannot find pairs that are {self.percent}% alike"
        )

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity from two odd sketches; 0 if half of their bits differ."""
        n_bits = 64 * self.sketch_longs
        hamming_distance = sum(
            F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(self.sketch_longs)
        )
        return F.greatest(
            1 + n_bits / (4 * self.samples) * F.log(1 - 2 * hamming_distance / n_bits),
            F.lit(0.0),
        )

    def least_plausible_estimate(self) -> float:
        """Return a lower bound that the estimate for a pair at the threshold almost never falls below."""
        threshold = self.percent / 100
        n_bits = 64 * self.sketch_longs
        load = 8 * self.samples * (1 - threshold) / n_bits
        sampling_variance = threshold * (1 - threshold) / self.samples
        collision_variance = (
            n_bits * (math.expm1(load) - load) / (4 * self.samples) ** 2
        )
        return threshold - _SKETCH_MARGIN_DEVIATIONS * math.sqrt(
            sampling_variance + collision_variance
        )


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            hashes, offsets = Words.split(
                pc.ascii_lower(batch["text"][chunk])
            ).shingles(width)
            yield batch["doc_id"][chunk], [
                distinct(hashes[start:end]) for start, end in pairwise(offsets.tolist())
            ]


def _to_int64_list_array(rows: np.ndarray | list[np.ndarray]) -> pa.Array:
    offsets = lengths_to_offsets([len(row) for row in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))


def shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Map doc_id and non-null text to doc_id and ``shingles``, the hashes of the text's distinct shingles."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, sets in _iter_shingle_sets(batches, config.shingle_words):
            yield pa.record_batch(
                {"doc_id": doc_ids, "shingles": _to_int64_list_array(sets)}
            )

    return texts.mapInArrow(shingle_batches, "doc_id long, shingles array<long>")


def _minhash_signatures(sets: list[np.ndarray], n_permutations: int) -> np.ndarray:
    """Return each set's minimum value under each permutation, hashed together with the permutation id."""
    permutation_ids = np.arange(1, n_permutations + 1, dtype=np.uint64)
    # Shingle hashes are already random, so multiplying by an odd number permutes them well enough.
    multipliers = splitmix64_finalize(permutation_ids).astype(np.uint32) | np.uint32(1)
    min_hashes = np.full(
        (len(sets), n_permutations), np.iinfo(np.uint32).max, np.uint32
    )
    for row, shingles in zip(min_hashes, sets):
        odd_hashes = shingles.astype(np.uint32) | np.uint32(1)
        for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
            np.minimum(
                row,
                np.multiply.outer(
                    multipliers, odd_hashes[start : start + _SHINGLES_PER_BATCH]
                ).min(axis=1),
                out=row,
            )
    return splitmix64_finalize(
        min_hashes.astype(np.uint64) | (permutation_ids << np.uint64(32))
    )


def _build_odd_sketches(signatures: np.ndarray, n_longs: int) -> np.ndarray:
    sketches = np.zeros((len(signatures), n_longs), np.uint64)
    word_index, bit_index = np.divmod(
        signatures % np.uint64(64 * n_longs), np.uint64(64)
    )
    flat_indices = np.arange(len(signatures))[:, None] * n_longs + word_index.astype(
        np.int64
    )
    np.bitwise_xor.at(
        sketches.ravel(), flat_indices.ravel(), np.uint64(1) << bit_index.ravel()
    )
    return sketches


def sketch_texts(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Map doc_id and non-null text to doc_id, n_shingles, a 128-bit digest of the shingle set, bands and sketch."""
    n_bands, band_width = config.banding()

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, sets in _iter_shingle_sets(batches, config.shingle_words):
            signatures = _minhash_signatures(sets, config.samples)
            columns = {
                "doc_id": doc_ids,
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array(
                    [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
                ),
                "bands": _to_int64_list_array(
                    signatures[:, : n_bands * band_width]
                    .reshape(-1, n_bands, band_width)
                    .sum(axis=2)
                ),
                "sketch": _to_int64_list_array(
                    _build_odd_sketches(signatures, config.sketch_longs)
                ),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)
