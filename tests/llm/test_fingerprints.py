import random
from itertools import count

import numpy as np
import pyarrow as pa
import pytest

from axlewatch.llm.fingerprints import Fingerprinter, with_fingerprints
from axlewatch.llm.words import Words, splitmix64_finalize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    physical_plan,
    prose,
    extract_shingles,
    with_conflicting_columns,
)
from tests.support import make_df, records


def _fingerprint_by_probing(text, bins, bits):
    minima = {}
    for shingle_hash in Words.split(pa.array([text.lower()])).shingles(5)[0].tolist():
        bin_id = (shingle_hash >> 32) * bins >> 32
        minima[bin_id] = min(shingle_hash, minima.get(bin_id, shingle_hash))

    def mix_hash(value):
        return int(splitmix64_finalize(np.array([value], np.uint64))[0])

    def get_bin_value(bin_id):
        probes = (mix_hash(bin_id << 32 | attempt) % bins for attempt in count())
        return minima.get(bin_id) or mix_hash(
            minima[next(probe for probe in probes if probe in minima)] ^ bin_id
        )

    packed = sum(
        get_bin_value(bin_id) % 2**bits << bin_id * bits for bin_id in range(bins)
    )
    return tuple(
        np.frombuffer(packed.to_bytes(bins * bits // 8, "little"), "<i8").tolist()
    )


def test_fingerprints_match_per_bin_probing_reference(spark):
    rng = random.Random(1)
    docs_df = documents(
        spark, [prose(rng, n_words) for n_words in (1, 4, 5, 6, 30, 200, 3000)]
    )
    for row in records(with_fingerprints(docs_df, Fingerprinter(bins=64, bits=2))):
        assert row.fingerprint == _fingerprint_by_probing(row.text, 64, 2)


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("n_words", [24, 1200])
def test_jaccard_estimate_is_unbiased_for_short_and_long_texts(spark, bits, n_words):
    rng = random.Random(2)
    fingerprinter = Fingerprinter(bits=bits)
    pairs = []
    for _ in range(150):
        shared_prefix = prose(rng, rng.randint(n_words // 2, n_words))
        pairs.append([f"{shared_prefix} {prose(rng, n_words // 4)}" for _ in range(2)])
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint("one"), fingerprinter.fingerprint("other")
    )
    errors = []
    for row in records(
        make_df(spark, pairs, "one string, other string").withColumn(
            "likeness", similarity
        )
    ):
        left = extract_shingles(row.one, 5)
        right = extract_shingles(row.other, 5)
        errors.append(row.likeness - len(left & right) / len(left | right))
    assert abs(np.mean(errors)) < 0.015
    assert np.std(errors) < (0.07 if bits == 1 else 0.05)


def test_fingerprints_edge_case_rows_without_shuffle(spark):
    long_text = prose(random.Random(3), 200_000)
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*EDGE_CASE_TEXTS, "ONE ", long_text, long_text[: len(long_text) // 2]],
        )
    )
    fingerprinted_df = with_fingerprints(docs_df)
    assert (
        fingerprinted_df.columns == docs_df.columns
        and "Exchange" not in physical_plan(fingerprinted_df)
    )
    by_text = {row.text: row.fingerprint for row in records(fingerprinted_df)}
    assert (
        by_text[None]
        == by_text[""]
        == by_text[EDGE_CASE_TEXTS[2]]
        != by_text["one"]
        == by_text["ONE "]
    )
    assert len(set(by_text.values())) == 6 and {
        len(fingerprint) for fingerprint in by_text.values()
    } == {16}
    assert with_fingerprints(documents(spark, [])).collect() == []


def test_rejects_bit_widths_that_cannot_be_packed():
    with pytest.raises(ValueError):
        Fingerprinter(bins=10, bits=4)
