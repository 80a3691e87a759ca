"""Document fingerprints using one-permutation MinHash, 128 bytes each by default.

Every shingle is hashed once, and each bin of the hash range keeps its minimum hash (Li, Owen and Zhang, 2012).
Empty bins are filled by optimal densification: each copies the first non-empty bin in its own probe sequence
(Shrivastava, 2017). Only the lowest bits of each bin are stored (b-bit MinHash), and similarity estimates are
corrected for the resulting random collisions (Li and König, 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewatch.llm.words import Words, iter_chunks, splitmix64_finalize, sanitize_text

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of ``bins`` values, ``bits`` wide, over ASCII-lowercased word shingles."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and the bins must fill whole 64-bit words"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the entire ``text``, packed into an array of longs.

        Text shorter than a shingle is treated as one shingle. Nulls and texts with no words share one fingerprint.
        """
        first_attempts = self._first_attempts()

        @F.arrow_udf("array<long>")
        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            packed = [
                self._pack(self._densify(self._bin(texts[chunk]), first_attempts))
                for chunk in iter_chunks(texts)
            ]
            offsets = np.arange(len(texts) + 1, dtype=np.int32) * (
                self.bins * self.bits // 64
            )
            return pa.ListArray.from_arrays(
                offsets, np.concatenate([np.empty(0, np.int64), *packed])
            )

        return compute_fingerprints(sanitize_text(text))

    def likeness(self, left_col: Column | str, right_col: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets from their fingerprints."""
        low_bit_mask = int(
            np.uint64(sum(1 << shift for shift in range(0, 64, self.bits))).astype(
                np.int64
            )
        )

        def count_mismatches(left: Column, right: Column) -> Column:
            diff_bits = left.bitwiseXOR(right)
            for step in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(
                    F.shiftrightunsigned(diff_bits, 1 << step)
                )
            return F.bit_count(diff_bits.bitwiseAND(F.lit(low_bit_mask)))

        n_mismatches = F.aggregate(
            F.zip_with(left_col, right_col, count_mismatches),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        similarity = 1 - n_mismatches / (self.bins * (1 - 0.5**self.bits))
        return F.when(similarity < 0, 0.0).otherwise(similarity)

    def _bin(self, texts: pa.Array) -> np.ndarray:
        hashes, offsets = Words.split(pc.ascii_lower(texts)).shingles(
            self.shingle_words
        )
        bins = (
            (hashes >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)
        ).astype(np.int64)
        min_hashes = np.full(len(texts) * self.bins, _EMPTY_BIN, np.uint64)
        np.minimum.at(
            min_hashes,
            np.repeat(np.arange(len(texts)) * self.bins, np.diff(offsets)) + bins,
            hashes,
        )
        return min_hashes.reshape(len(texts), self.bins)

    def _first_attempts(self) -> np.ndarray:
        """Return a matrix whose ``[source, target]`` entry is the attempt at which bin target first probes bin source.

        Probe sequences are the same for every text, so they are precomputed instead of evaluated per empty bin.
        """
        attempts = np.arange(32 * self.bins, dtype=np.int32)
        first_attempts = np.full((self.bins, self.bins), len(attempts), np.int32)
        for bin_index, row in enumerate(first_attempts):
            probes = splitmix64_finalize(
                attempts.astype(np.uint64) | np.uint64(bin_index << 32)
            ) % np.uint64(self.bins)
            np.minimum.at(row, probes.astype(np.int64), attempts)
        return first_attempts.T.copy()

    @staticmethod
    def _densify(min_hashes: np.ndarray, first_attempts: np.ndarray) -> np.ndarray:
        for row, is_empty in zip(min_hashes, min_hashes == _EMPTY_BIN):
            source_bins = np.flatnonzero(~is_empty)
            if 0 < len(source_bins) < len(row):
                copied_hashes = row[
                    source_bins[first_attempts[source_bins][:, is_empty].argmin(axis=0)]
                ]
                # Rehash each copy with its bin index so that one low-bit collision does not repeat across bins.
                row[is_empty] = splitmix64_finalize(
                    copied_hashes ^ np.flatnonzero(is_empty).astype(np.uint64)
                )
        return min_hashes

    def _pack(self, min_hashes: np.ndarray) -> np.ndarray:
        low_bits = (min_hashes & np.uint64(2**self.bits - 1)).reshape(
            -1, 64 // self.bits
        )
        return np.bitwise_or.reduce(
            low_bits << np.arange(0, 64, self.bits, dtype=np.uint64), axis=1
        ).view(np.int64)


def with_fingerprints(
    docs_df: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add or replace a ``fingerprint`` column computed from ``text``, without shuffling or dropping rows."""
    return docs_df.withColumn("fingerprint", fingerprinter.fingerprint("text"))
