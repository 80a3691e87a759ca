"""License detection tests. The copyright holders and modified notices are fictional."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from axlewatch.llm.corpus import read_table
from axlewatch.llm.license_texts import LICENSE_TEMPLATES
from axlewatch.llm.licenses import LicenseScanner, license_scan, with_licenses
from axlewatch.llm.patience import align, longest_increasing_subsequence
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    physical_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import records

numbers = st.lists(st.integers(0, 15), max_size=30)


def _scan(text):
    (findings,) = LicenseScanner().scan(pa.array([text]))
    return [
        (name, round(coverage, 2), text[start:end])
        for name, coverage, start, end in findings
    ]


@settings(deadline=None, database=None)
@given(numbers)
def test_patience_sorting_finds_longest_increasing_subsequence(values):
    lengths = []
    for value in values:
        lengths.append(
            1
            + max(
                (
                    length
                    for length, previous in zip(lengths, values)
                    if previous < value
                ),
                default=0,
            )
        )
    result = longest_increasing_subsequence(list(enumerate(values)))
    assert len(result) == max(lengths, default=0) and all(
        a < c and b < d for (a, b), (c, d) in pairwise(result)
    )


@settings(deadline=None, database=None)
@given(numbers, numbers)
def test_align_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs) and all(
        a < c and b < d for (a, b), (c, d) in pairwise(pairs)
    )
    assert align(text, text) == [(i, i) for i in range(len(text))]


def test_align_matches_repeated_word_when_unique_within_gap():
    text = "A x the y B z the w C".split()
    template = "A p the q B r the s C".split()
    assert align(text, template) == [(0, 0), (2, 2), (4, 4), (6, 6), (8, 8)]


@pytest.mark.parametrize("name", LICENSE_TEMPLATES)
def test_each_template_matches_only_its_own_license(name):
    rng = random.Random(1)
    for template in LICENSE_TEMPLATES[name]:
        text = f"the \U0001f600 of İ {prose(rng, 200)} the\n{template} of the {prose(rng, 50)}"
        assert _scan(text) == [(name, 1.0, template.rstrip("."))]


def test_detects_edited_notice_in_comment_with_partial_coverage():
    words = LICENSE_TEMPLATES["MIT"][-1].upper().split()
    words[30:36] = ["by", "Example", "Widgets", "Ltd"]
    ((name, coverage, passage),) = _scan(
        "int main;\n * " + "\n * ".join(words) + "\n */ return"
    )
    assert (
        name == "MIT"
        and 0.9 < coverage < 1
        and passage.startswith("PERMISSION")
        and passage.endswith("SOFTWARE")
    )


def test_detects_adjacent_and_repeated_notices():
    text = (
        "All rights reserved. " * 3
        + "Licensed under CC BY-NC 4.0. Released under the MIT License."
    )
    assert [name for name, _, _ in _scan(text)] == [
        "LicenseRef-all-rights-reserved"
    ] * 3 + ["CC-BY-NC-4.0", "MIT"]


def test_ignores_scattered_or_shuffled_words_and_unknown_licenses():
    rng = random.Random(2)
    words = LICENSE_TEMPLATES["MIT"][-1].split()
    assert _scan(" ".join(f"{word} {prose(rng, 3)}" for word in words)) == []
    assert _scan(" ".join(rng.sample(words, len(words)))) == []
    assert _scan("Released under the Example License.") == []


def test_scans_edge_case_rows_without_truncation_or_shuffle(spark):
    long_text = prose(random.Random(3), 200_000) + " All rights reserved"
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, *[{"doc_id": None, "text": long_text}] * 2])
    )
    scanned_df = with_licenses(docs_df)
    assert scanned_df.columns == docs_df.columns and "Exchange" not in physical_plan(
        scanned_df
    )
    finding = (
        "LicenseRef-all-rights-reserved",
        1.0,
        len(long_text) - 19,
        len(long_text),
    )
    assert [row.findings for row in records(scanned_df)] == [()] * len(
        EDGE_CASE_TEXTS
    ) + [(finding,)] * 2
    assert with_licenses(documents(spark, [])).collect() == []


def test_flags_exactly_the_sample_documents_that_mention_licenses(spark, sample_dir):
    rows = records(
        license_scan(spark, sample_dir).join(
            read_table(spark, sample_dir, "documents"), "doc_id"
        )
    )
    assert any(row.licenses for row in rows)
    for row in rows:
        assert bool(row.licenses) == (
            "license" in row.text.lower() or "rights reserved" in row.text
        )
