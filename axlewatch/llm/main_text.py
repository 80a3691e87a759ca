"""Extract the main text of web pages using wrappers inferred from all pages of each host.

Pages with the same shape are merged map-side. Different shapes are aligned by tree aggregation, so no task
processes all pages of a large host, and in a fixed order, so results are deterministic.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.llm.article_slots import ArticleFinder, own_slots
from axlewatch.llm.corpus import read_table
from axlewatch.llm.html_tokens import tokenize
from axlewatch.llm.rows import map_rows
from axlewatch.llm.words import sanitize_text
from axlewatch.llm.wrappers import (
    Term,
    generalize_wrapper,
    merge,
    build_page_expression,
)
from axlewatch.operators.joins import enrich
from axlewatch.storage.scratch import materialize

_GROUPS_PER_HOST = (4096, 64, 1)
_PAGES_PER_BATCH = 2000
_TERMS_PER_BATCH = 20_000
_WRAPPER_CACHE_MAX_CHARS = 4 * 2**20
_PARTIAL_WRAPPER_SCHEMA = "host string, shape long, wrapper string"


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host of a URL, or an empty string if the URL is null or has no host."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return F.coalesce(F.lower(host), F.lit(""))


def _merge_equal_shapes(pages: Iterator[tuple]) -> Iterator[tuple]:
    while True:
        merged: dict[tuple, Term] = {}
        for host, html in islice(pages, _PAGES_PER_BATCH):
            page, _ = build_page_expression(tokenize(html))
            shape = [
                (term.tag, term.names, term.optional, len(term.body))
                for term in page.walk()
            ]
            key = host, xxhash.xxh3_64_intdigest(repr(shape).encode()) >> 1
            merged[key] = merge(merged[key], page) if key in merged else page
        if not merged:
            return
        yield from ((*key, wrapper.to_json()) for key, wrapper in merged.items())


def _merge_wrappers(wrappers: Iterator[Term]) -> Term:
    """Merge wrappers, generalizing only periodically so that rare terms have a chance to recur first."""
    merged, terms_added = next(wrappers), 0
    for wrapper in wrappers:
        terms_added += sum(1 for _ in wrapper.walk())
        merge(merged, wrapper)
        if terms_added > _TERMS_PER_BATCH:
            merged = generalize_wrapper(merged, own_slots)
            terms_added = 0
    return generalize_wrapper(merged, own_slots)


def _merge_groups(partials: Iterator[tuple]) -> Iterator[tuple]:
    for key, group_rows in groupby(partials, key=lambda partial: partial[:2]):
        shapes = groupby(group_rows, key=lambda partial: partial[2])
        wrappers = (
            reduce(merge, (Term.from_json(partial[3]) for partial in shape_rows))
            for _, shape_rows in shapes
        )
        yield *key, _merge_wrappers(wrappers).to_json()


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one wrapper per ``url`` host. Returns host and ``wrapper``, serialized for ``Term.from_json``."""
    pages_with_host = pages.select(
        extract_host("url").alias("host"), sanitize_text("html").alias("html")
    )
    partials = map_rows(pages_with_host, _merge_equal_shapes, _PARTIAL_WRAPPER_SCHEMA)
    for n_groups in _GROUPS_PER_HOST:
        grouped = partials.select(
            "host", (F.col("shape") % n_groups).alias("group"), "shape", "wrapper"
        )
        ordered = grouped.repartition("host", "group").sortWithinPartitions(
            "host", "group", "shape"
        )
        partials = map_rows(ordered, _merge_groups, _PARTIAL_WRAPPER_SCHEMA)
    return materialize(partials.drop("shape"))


def _extract_articles(pages: Iterator[tuple]) -> Iterator[tuple]:
    cache, cached_chars = {}, 0
    for page_id, url, html, wrapper in pages:
        if wrapper and wrapper not in cache:
            if cached_chars > _WRAPPER_CACHE_MAX_CHARS:
                cache, cached_chars = {}, 0
            cache[wrapper], cached_chars = Term.from_json(wrapper), cached_chars + len(
                wrapper
            )
        page, texts = build_page_expression(tokenize(html))
        yield page_id, url, ArticleFinder(
            page, texts, cache.get(wrapper, page)
        ).article()


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Map each (page_id, url, html) row to page_id, url, the article's ``text`` and its ``n_chars``.

    By default, ``wrappers`` are inferred from ``pages``. Character references are decoded, whitespace is
    collapsed, and blocks are joined with one space. Null or empty html yields an empty text. Pages without a
    host are treated as one site, duplicate rows each count, and other columns are ignored.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    pages_with_host = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        sanitize_text("html").alias("html"),
        extract_host("url").alias("host"),
    )
    joined = enrich(pages_with_host, wrappers, ["host"], "page_id", "left").select(
        "page_id", "url", "html", "wrapper"
    )
    texts = map_rows(joined, _extract_articles, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from every web page, removing boilerplate such as menus, ads, notices and comments."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
