"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.llm.corpus import SCHEMAS
from tests.support import make_df

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "one",
    "İ ß \U0001f600 é x",
    "a\x00b <|endoftext|>",
]


def word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))


def prose(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` random words, grouped into sentences and lines."""
    words = [word(rng) for _ in range(n_words)]
    sentences = [
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).rstrip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def documents(spark: SparkSession, rows: Iterable[str | dict | None]) -> DataFrame:
    """Build a documents DataFrame from texts or dicts of column values.

    By default, ``doc_id`` counts up from 0 and all rows share the same language and source.
    """
    partial_rows = [row if isinstance(row, dict) else {"text": row} for row in rows]
    full_rows = [
        {"doc_id": doc_id, "lang": "en", "source": "web", **row}
        for doc_id, row in enumerate(partial_rows)
    ]
    return make_df(spark, full_rows, SCHEMAS["documents"])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns, or need quoting."""
    names = """row key id hash size draw copies target weight whole_epochs score verdict kept cohort bucket node digest
        component_id n_words length piece offset ids slot shard fingerprint findings host wrapper block part _salt
        _slice odd.name""".split()
    return df.withColumns({name: F.lit(name) for name in names})


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
