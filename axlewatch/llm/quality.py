"""Quality filtering with fixed thresholds and robust multivariate outlier detection, using only DataFrame operations.

Each text is reduced to a few ratio features, transformed to be roughly normal. A document is rejected if its
features have a large Mahalanobis distance from the minimum covariance determinant estimate for its language and
source. Traits that are typical of a source, such as symbols in a programming forum, are therefore not penalized.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.llm.corpus import read_table
from axlewatch.llm.robust import RobustCovariance, chi_square_quantile
from axlewatch.llm.rows import split_by_bloom_filter, unwrap, wrap
from axlewatch.llm.words import WORD_PATTERN, split_words
from axlewatch.operators.joins import enrich
from axlewatch.storage.scratch import materialize

# Each feature's SQL expression and minimum standard deviation. An address, a heading or a refrain makes clean
# prose vary by about that much, even if most documents in a cohort contain none.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.10),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.03),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.06),
    "non_letters": ("sqrt(n_non_letters / word_chars)", 0.08),
    "duplicate_lines": ("n_dup_lines / n_lines", 0.12),
    "repetition": ("n_repeat_words / n_words", 0.08),
    "variety": ("ln(n_distinct_words + 1) / ln(n_words + 1)", 0.03),
}


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``false_alarms`` is the false positive rate for a normally distributed cohort.

    A source with fewer than ``smallest_cohort`` documents in a language falls back to the language-wide estimate.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_window: int = 8
    support: float = 0.6
    false_alarms: float = 1e-7
    smallest_cohort: int = 50


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _ngram_hashes(words: Column, n: int) -> Column:
    """Compute a 64-bit hash of each word n-gram by combining the hashes of its two halves, which may overlap."""
    if n == 1:
        return words

    def combine_halves(half_hashes: Column) -> Column:
        count = F.size(half_hashes) - n // 2
        first = F.slice(half_hashes, 1, count)
        second = F.slice(half_hashes, 1 + n // 2, count)
        return F.zip_with(first, second, lambda left, right: F.xxhash64(left, right))

    return _let(_ngram_hashes(words, n - n // 2), combine_halves)


def _count_repeated_ngram_words(words: Column, n: int) -> Column:
    """Count the words covered by n-grams that occur more than once in the text."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry["run"] == F.get(sorted_ngrams, i - 1)["run"]) | (
                entry["run"] == F.get(sorted_ngrams, i + 1)["run"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(n))
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    def count_repeated_words(hashes: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                hashes, lambda ngram, i: F.struct(ngram.alias("run"), i.alias("start"))
            )
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            _let(_let(sorted_ngrams, find_duplicate_starts), count_covered_words)
        )

    return F.when(
        F.size(words) > n, _let(_ngram_hashes(words, n), count_repeated_words)
    ).otherwise(0)


def text_statistics(
    text: Column | str, repeat_window: int = QualityRules.repeat_window
) -> Column:
    """Return a struct of counts over the full ``text``, all 0 for null. Line counts exclude lines without words."""
    text = F.coalesce(text, F.lit(""))

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words, repeat_window),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]")),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _let(
        F.struct(split_words(text).alias("words"), lines.alias("lines")), compute_counts
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return doc_id, the ``text_statistics``, base_failed, kept, distance and row_hash for each row of ``docs``.

    ``base_failed`` flags texts that are too short (including null and empty ones) or too repetitive. These have
    a null distance and are excluded from fitting. A null language or source forms its own cohort. Duplicate rows
    are each counted and get the same result. Other columns are ignored.
    """
    cohort_keys = {
        "own_cohort": _null_safe_hash("lang", "source"),
        "wide_cohort": _null_safe_hash("lang"),
    }
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    statistics = materialize(
        docs.select(
            "doc_id",
            F.inline(F.array(text_statistics("text", rules.repeat_window))),
            _row_hash().alias("row_hash"),
            *[cohort.alias(name) for name, cohort in cohort_keys.items()],
        ).withColumn(
            "base_failed", (F.col("n_words") < max(rules.min_words, 1)) | too_repetitive
        )
    )
    passed = statistics.filter(~F.col("base_failed"))
    features = passed.withColumns(
        {name: F.expr(formula) for name, (formula, _) in FEATURES.items()}
    )
    estimator = RobustCovariance(
        {name: floor for name, (_, floor) in FEATURES.items()}, rules.support
    )
    estimates = estimator.fit(
        features.select(
            "row_hash", *FEATURES, F.explode(F.array(*cohort_keys)).alias("cohort")
        )
    )

    cohort_sizes = estimates.select(
        F.col("cohort").alias("own_cohort"), F.col("members").alias("own_members")
    )
    cohort = F.when(
        F.col("own_members") >= rules.smallest_cohort, F.col("own_cohort")
    ).otherwise(F.col("wide_cohort"))
    assigned = enrich(features, cohort_sizes, ["own_cohort"], "row_hash").withColumn(
        "cohort", cohort
    )
    scored = estimator.with_distances(assigned, estimates).select(
        *statistics.columns,
        (
            F.col("squared_distance")
            <= chi_square_quantile(1 - rules.false_alarms, len(FEATURES))
        ).alias("kept"),
        F.round(F.sqrt("squared_distance"), 4).alias("distance"),
    )
    failed = statistics.filter("base_failed").withColumn("kept", F.lit(False))
    return scored.unionByName(failed, allowMissingColumns=True).drop(*cohort_keys)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    rejected = materialize(
        evaluate_quality(docs, rules)
        .filter(~F.col("kept"))
        .select("doc_id", "row_hash")
    )
    split = split_by_bloom_filter(
        wrap(docs, id=F.col("doc_id"), hash=_row_hash()),
        rejected.select(F.col("row_hash").alias("hash")),
    )
    join_condition = F.col("id").eqNullSafe(F.col("doc_id")) & (
        F.col("hash") == F.col("row_hash")
    )
    return unwrap(
        split.others.union(split.may_match.join(rejected, join_condition, "left_anti"))
    )


def _null_safe_hash(*columns: str) -> Column:
    """Hash ``columns`` together with their null flags, since a plain hash skips nulls."""
    return F.xxhash64(*columns, *[F.isnull(column) for column in columns])


def _row_hash() -> Column:
    return _null_safe_hash("doc_id", "text", "lang", "source")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short, too repetitive, or outliers for their language and source."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "distance")
