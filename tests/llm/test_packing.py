import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from axlewatch.llm import tokens
from axlewatch.llm.packing import (
    WORD_VOCABULARY,
    assemble_sequences,
    split_into_pieces,
    build_packing_manifest,
    place_pieces,
    plan_best_fit,
)
from axlewatch.llm.tokens import TextEncoder, WordEncoder, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import records, to_sorted_tuples


@cache
def _tokenizer(name):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def _ids(text, name=WORD_VOCABULARY):
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def _sequential_best_fit(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [i for i, load in enumerate(loads) if load + length <= capacity]
        if candidates:
            loads[max(candidates, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    return sorted(loads)


def _contiguous_sequence_loads(placements):
    """Assert that (sequence, offset, length) placements are contiguous and return the sorted sequence loads."""
    loads = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 25)))
def test_histogram_plan_matches_sequential_best_fit(histogram):
    plan = plan_best_fit(histogram, 50)
    ranks = defaultdict(list)
    placements = []
    for slots in plan:
        for i in range(slots.pieces):
            sequence, position = divmod(i, slots.per_sequence)
            placements.append(
                (
                    slots.first_sequence + sequence,
                    slots.first_offset + position * slots.length,
                    slots.length,
                )
            )
            ranks[slots.length].append(slots.first_rank + i)
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert _contiguous_sequence_loads(placements) == _sequential_best_fit(
        Counter(histogram).elements(), 50
    )


def test_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(1)
    histogram = {length: rng.randrange(1, 500_000_000) for length in range(1, 4097)}
    plan = plan_best_fit(histogram, 4096)
    assert len(plan) < 10 * 4096
    assert sum(slots.pieces for slots in plan) == sum(histogram.values())


def test_word_encoder_matches_text_encoder_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 300)
    rng = random.Random(2)
    definition = tokenizer_file(WORD_VOCABULARY).read_text()
    word_encoder = WordEncoder(definition)
    text_encoder = TextEncoder(definition)
    alphabet = "aB'sΣς1.,<|> \n\t  ́\x1c\x85é漢\U0001f600"
    for texts in [
        [""],
        [prose(rng, 900)],
        *[["".join(rng.choices(alphabet, k=60)) for _ in range(50)]] * 2,
    ]:
        for actual, expected in zip(
            word_encoder.encode(pa.array(texts)), text_encoder.encode(pa.array(texts))
        ):
            assert actual.tolist() == expected.tolist()


def test_manifest_splits_and_packs_all_rows_including_edge_cases(spark):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 4095,
        "a " * 4096,
        prose(rng, 30_000),
        *[prose(rng, rng.randint(1, 1500)) for _ in range(80)],
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    rows += [rows[12], rows[12], {"doc_id": None, "text": "nameless"}]
    expected = []
    for row in rows:
        ids = np.array([*_ids(row["text"]), 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.append(
                (
                    row["doc_id"],
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens.tobytes()),
                )
            )

    docs = with_conflicting_columns(documents(spark, rows))
    actual = to_sorted_tuples(build_packing_manifest(docs))
    assert Counter(piece[:5] for piece in actual) == Counter(expected)
    loads = _contiguous_sequence_loads(
        (sequence, offset, length) for _, _, _, length, _, sequence, offset in actual
    )
    assert loads == _sequential_best_fit([piece[3] for piece in expected], 4096)
    assert to_sorted_tuples(build_packing_manifest(docs.repartition(5))) == actual


def test_assembled_sequences_round_trip_document_tokens(spark):
    rng = random.Random(4)
    name = "byte_bpe_50k.json"
    eos_id = 50256
    texts = [prose(rng, rng.randint(0, 25)) for _ in range(40)]
    pieces = split_into_pieces(
        documents(spark, texts), tokenizer_file(name), eos_id, capacity=128
    )
    recovered = {}
    for sequence in records(assemble_sequences(place_pieces(pieces, capacity=128))):
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) <= 128
        recovered |= {
            doc_id: chunk.tolist()
            for doc_id, chunk in zip(
                sequence.doc_ids, np.split(ids, sequence.offsets[1:])
            )
        }
    assert recovered == {
        doc_id: [*_ids(text, name), eos_id] for doc_id, text in enumerate(texts)
    }
    with pytest.raises(ValueError, match="does not fit"):
        place_pieces(pieces, capacity=16)


def test_manifest_is_empty_for_empty_input(spark):
    assert build_packing_manifest(documents(spark, [])).isEmpty()
