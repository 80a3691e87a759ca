from collections import Counter

import pytest

from axlewatch.llm.sharding import (
    assign_shards,
    document_shards,
    build_lookup_table,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    physical_plan,
    with_conflicting_columns,
)
from tests.support import records, to_sorted_tuples


def test_equally_weighted_shards_differ_by_at_most_one_slot():
    assert set(Counter(build_lookup_table(64)).values()) == {1024, 1025}


def test_slot_counts_are_proportional_to_weights():
    slot_counts = Counter(build_lookup_table({3: 1, 10: 2.5, 11: 0.5}, 4001))
    assert [slot_counts[shard] for shard in (3, 10, 11)] == pytest.approx(
        [1000, 2500, 500], abs=1
    )


def test_removing_a_shard_reassigns_few_slots_between_remaining_shards():
    before = build_lookup_table(64)
    after = build_lookup_table({shard: 1 for shard in range(64) if shard != 17})
    assert sum(old not in (17, new) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, size", [(0, 7), (8, 7), (2, 9), ({1: 0}, 7), (2, 2**31 - 1)]
)
def test_build_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_shards_are_assigned_without_shuffle_and_round_trip_through_storage(
    spark, tmp_path
):
    rows = [
        *EDGE_CASE_TEXTS,
        "x" * 2_000_000,
        *[{"doc_id": None}] * 2,
        *[{"doc_id": 3}] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assigned = assign_shards(docs, 4, size=101)
    lookup_table = build_lookup_table(4, 101)
    assert "hashpartitioning" not in physical_plan(assigned)
    assignments = records(assigned)
    assert len(assignments) == len(rows) and all(
        row.shard == lookup_table[row.slot] for row in assignments
    )
    assert len({(row.doc_id, row.slot) for row in assignments}) == len(
        {row.doc_id for row in assignments}
    )
    assert to_sorted_tuples(
        write_shards(assigned, str(tmp_path / "shards"))
    ) == to_sorted_tuples(assigned)
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        f"shard={row.shard}" for row in assignments
    }
    assert (
        write_shards(assign_shards(docs.limit(0)), str(tmp_path / "none")).collect()
        == []
    )


def test_sample_corpus_is_distributed_across_all_shards(spark, sample_dir):
    rows = records(document_shards(spark, sample_dir))
    sizes = Counter(row.shard for row in rows)
    assert len({row.doc_id for row in rows}) == len(rows) and len(sizes) == 64
    assert max(sizes.values()) < 2.5 * len(rows) / 64
