"""End-to-end corpus pipeline tests. The corpus, including its junk text and placeholder toxic words, is synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from axlewatch.llm.mixing import plan_mix
from axlewatch.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, losing_executors, records, to_sorted_tuples

CLEAN = range(150)
TOXIC = range(150, 190)
COPIES = range(190, 220)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(1)
    output_dir = tmp_path_factory.mktemp("corpus")
    texts = [prose(rng, rng.choice([100, 200, 3000])) for _ in CLEAN]
    texts += [
        f"{prose(rng, 150)} {' '.join(rng.choices(['grumph', 'snarkle', 'blorty'], k=5))}"
        for _ in TOXIC
    ]
    texts += [texts[doc_id % 10] + rng.choice(["", " Thanks."]) for doc_id in COPIES]
    texts += ["$$$ ".join(prose(rng, 100).split()) for _ in range(20)] + EDGE_CASE_TEXTS
    docs_df = documents(
        spark,
        [
            {"text": text, "source": rng.choice(["books", "web", None])}
            for text in texts
        ],
    )
    with_conflicting_columns(docs_df).write.parquet(
        str(output_dir / "documents.parquet")
    )
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(0, len(texts), 2)]
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


def test_stages_produce_expected_output_and_tolerate_executor_loss(spark, corpus_dir):
    results = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir)))
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    high_quality, non_toxic, deduplicated, mixed = (
        Counter(row.doc_id for row in records(df)) for df in results[1:-1]
    )
    assert high_quality == Counter([*CLEAN, *TOXIC, *COPIES])
    assert non_toxic == Counter([*CLEAN, *COPIES])
    assert deduplicated == Counter(CLEAN)
    assert mixed == Counter(
        {row.doc_id: row.copies for row in records(plan_mix(results[3]))}
    )
    assert set(mixed.values()) == {1, 2}
    assert (
        Counter(row.doc_id for row in records(results[-1]) if row.piece == 0) == mixed
    )
    with losing_executors(spark):
        assert to_sorted_tuples(
            corpus_pipeline.run(spark, corpus_dir)
        ) == to_sorted_tuples(results[-1])


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, corpus_dir, stage):
    assert (
        dict(corpus_pipeline.STAGES)[stage](
            spark, documents(spark, []), corpus_dir
        ).collect()
        == []
    )
