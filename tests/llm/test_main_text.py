"""Main text extraction tests. All sites, pages and reader comments are synthetic."""

import html
import random
import re

import pytest

from axlewatch.llm.corpus import SCHEMAS, read_table
from axlewatch.llm.html_tokens import tokenize
from axlewatch.llm.main_text import extract_main_text, infer_wrappers, page_texts
from axlewatch.llm.wrappers import MAX_WRAPPER_SIZE, Term, merge, build_page_expression
from tests.llm.support import prose, with_conflicting_columns
from tests.support import make_df, records, to_sorted_tuples

# The last three layouts have no semantic tags or class names, so boilerplate can only be found by comparing pages.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article><h1>{title}</h1>{first}
        <aside>{side}</aside><form><label>Mail</label><button>Send</button></form>{rest}<footer>{side}</footer>
        <section id="comments">{comments}</section></article></main><footer>{notice}</footer>""",
    "named": """<div class="page has-sidebar"><div class="cookieNotice">{notice}</div><div id="top-menu">{menu}</div>
        <h1>{title}</h1><div class="post-{number} text">{first}<div class="ad-slot">{side}</div>{rest}</div>
        <div class="sidebar">{side}</div><div class="comment-list">{comments}</div></div>""",
    "opaque": """<div class="k1">{menu}</div><div class="k2"><p>{notice}</div><div class="k3"><h1>{title}</h1>{first}
        <div class="k4">Read on after the break</div>{rest}<div class="k8">{menu}</div></div>
        <div class="k5">{side}</div><div class="k6">{comments}</div>""",
    "bare": """<div>{menu}</div><div><p>{notice}</div><div><h1>{title}</h1>{first}{rest}<div>{comments}</div></div>
        <div>{side}</div>""",
    "table": """<table><tr><td colspan=3>{notice}<tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<td>{side}
        <tr><td>{comments}</table>""",
}


def _generate_site(rng, layout, n_pages):
    notice = prose(rng, 150)
    for page_number in range(n_pages):
        title, *paragraphs = (
            prose(rng, rng.choice([3, 40, 90])) for _ in range(rng.randint(2, 7))
        )
        fragments = {
            "menu": "<ul>"
            + "".join(
                f"<li><a href='/{i}'>{prose(rng, 9)}</a>"
                for i in range(rng.randint(1, 9))
            )
            + "</ul>",
            "first": f"<p>{paragraphs[0]}</p>",
            "rest": "".join(
                rng.choice(["<p>{}</p>", "<h2>{}</h2>", "<ul><li>{}</ul>"]).format(text)
                for text in paragraphs[1:]
            ),
            "side": f"<p>{prose(rng, 25)}</p>",
            "comments": "".join(
                f"<div><div>{prose(rng, 2)}</div><p>{prose(rng, 80)}</p></div>"
                for _ in range(rng.randint(0, 6))
            ),
        }
        page = layout.format(
            title=title, notice=notice, number=page_number, **fragments
        )
        yield f"<html><head><title>{title}</title></head><body>{page}", " ".join(
            " ".join([title, *paragraphs]).split()
        )


def _pages_frame(spark, rows):
    return make_df(
        spark, [(page_id, *row) for page_id, row in enumerate(rows)], SCHEMAS["pages"]
    )


def _texts(pages_df, wrappers_df=None):
    return [
        row.text
        for row in sorted(
            records(extract_main_text(pages_df, wrappers_df)),
            key=lambda row: row.page_id,
        )
    ]


def test_merge_generalizes_mismatches_to_slots_optional_terms_and_repeated_groups():
    item_template = "<div class=item><h1>{}</h1></div>"
    pages = [
        "<nav>Home</nav>" + item_template.format("one"),
        "<nav>Home</nav><aside>Sale</aside>"
        + item_template.format("two")
        + item_template.format("three"),
    ]
    wrapper = merge(*[build_page_expression(tokenize(page))[0] for page in pages])
    expected = "<html><nav>#text</nav>(<aside>#text</aside>)?(<div item><h1>#slot</h1></div>)+</html>"
    assert wrapper.pattern() == Term.from_json(wrapper.to_json()).pattern() == expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_articles_from_seen_and_unseen_pages(spark, layout):
    sources, articles = zip(*_generate_site(random.Random(1), LAYOUTS[layout], 40))
    pages_df = _pages_frame(
        spark, [(f"https://News.example.org:80/{layout}", source) for source in sources]
    )
    assert _texts(pages_df, infer_wrappers(pages_df.filter("page_id < 20"))) == list(
        articles
    )


def test_wrappers_are_independent_of_partitioning_and_bounded_in_size(spark):
    rows = [
        ("http://a.example.org/", source)
        for source, _ in _generate_site(random.Random(2), LAYOUTS["opaque"], 60)
    ]
    rows += [
        ("http://b.example.org/", f"<div class=x{i}y><p>text {i}</p></div>")
        for i in range(600)
    ]
    pages_df = _pages_frame(spark, rows)
    wrappers_df = infer_wrappers(pages_df)
    assert to_sorted_tuples(wrappers_df) == to_sorted_tuples(
        infer_wrappers(pages_df.repartition(5))
    )
    assert all(
        len(list(Term.from_json(row.wrapper).walk())) <= MAX_WRAPPER_SIZE
        for row in records(wrappers_df)
    )
    assert _texts(pages_df, wrappers_df)[60:] == [f"text {i}" for i in range(600)]


def _page_with_paragraph_ids(number):
    rng = random.Random(number)
    paragraphs = [
        " ".join(prose(rng, 40 if number % 5 else 2).split()) for _ in range(2)
    ]
    body = "".join(
        f'<p id="p{number}x{i}y">{text}</p>' for i, text in enumerate(paragraphs)
    )
    return (
        f"<article>{body}</article><div class=k5><p>{prose(rng, 40)}</p></div>",
        " ".join(paragraphs),
    )


@pytest.mark.parametrize("n_pages", [20, 50_000])
def test_extracts_paragraphs_with_unique_ids_regardless_of_host_size(spark, n_pages):
    sources, articles = zip(*map(_page_with_paragraph_ids, range(n_pages)))
    pages_df = _pages_frame(
        spark, [("http://example.org/", source) for source in sources]
    )
    wrappers_df = infer_wrappers(pages_df)
    assert (
        sum(
            text == article
            for text, article in zip(_texts(pages_df, wrappers_df), articles)
        )
        == n_pages
    )
    terms = list(Term.from_json(wrappers_df.first().wrapper).walk())
    assert len(terms) <= MAX_WRAPPER_SIZE
    assert sum(term.chars for term in terms) == sum(
        len(re.sub("<[^>]*>", "", source)) for source in sources
    )


def test_unseen_paragraphs_count_toward_their_container(spark):
    source, article = _page_with_paragraph_ids(1)
    stub = "<article><p>Soon</p></article><div class=k5><p>A box that is far longer than the article</p></div>"
    wrappers_df = infer_wrappers(_pages_frame(spark, [("http://example.org/", stub)]))
    assert _texts(
        _pages_frame(spark, [("http://example.org/", source)]), wrappers_df
    ) == [article]


def test_aligns_large_pages_without_truncation(spark):
    padding = "".join(f"<div class=x{i}y>filler {i}</div>" for i in range(600))
    sources, articles = zip(
        *_generate_site(random.Random(1), LAYOUTS["opaque"] + padding, 40)
    )
    assert (
        len(list(build_page_expression(tokenize(sources[0]))[0].walk()))
        > MAX_WRAPPER_SIZE
    )
    texts = _texts(
        _pages_frame(spark, [("http://example.org/", source) for source in sources])
    )
    assert sum(text == article for text, article in zip(texts, articles)) == 40


def test_removes_boilerplate_at_any_nesting_depth(spark):
    page = """<nav>{0}Home</nav><article><h1>Title</h1><p>body<div class=ad>Buy now</div>{0}end</article>
        <section class=comments>{0}<p>a much longer opinion</section><footer>{0}Small print</footer>"""
    prefixes = [
        "<div>" * 48,
        "<div>" * 5000,
        "<div class=k>" * 5000,
        "<form><div class=content>" * 2500,
    ]
    sources = [
        prefix + page.format(unclosed_tags)
        for prefix in prefixes
        for unclosed_tags in ("", "<div>" * 200)
    ]
    texts = _texts(
        _pages_frame(
            spark,
            [
                (f"http://host{i}.example.org", source)
                for i, source in enumerate(sources)
            ],
        )
    )
    assert texts.count("Title body end") == 8


def test_handles_malformed_and_edge_case_html_on_single_page_hosts(spark):
    cases = {
        "plain text, 1 < 2": "plain text, 1 < 2",
        "<p>a&amp;lt;b &#x1F600;&nbsp;&eacute;\n\t c&#"
        + "9" * 5000
        + ";": "a&lt;b \U0001f600 é c�",
        "<P>un<b>bro</b>ken<BR>line<p title='a > b'><i>next</div></span>": "unbroken line next",
        "<script>var end = '</p>';</script><style>p {}</style><!-- <p>no --><p>yes<script>cut off": "yes",
        "<p>shown<p hidden>secret<p style='display: none'>secret": "shown",
        "<p>see <a href=x>this link</a> too<ul><li><a href=y>Home</a></ul>": "see this link too",
        "<article><p>intro<table><tr><th>a<th>b<tr><td>1<td>2</table></article>": "intro a b 1 2",
        "<p>before <span class=ad>Buy now</span> after <svg/>icon": "before after icon",
        "<article><header><h1>Title</h1>By somebody</header><div class=k><p>body</div></article>": "Title body",
        "<div class=a><p>brief</div><div class=b><h3>2 Comments</h3><p>a longer opinion<p>and another</div>": "brief",
        "<div class=a><div>one line</div><div>next line</div></div><div class=b>a longer box</div>": "one line next line",
        "<form><nav>Home</nav><main><p>inside a page-wide form</main></form>": "inside a page-wide form",
        "<nav><a href=/>Home</a></nav><article></article><footer>Small print</footer>": "",
        "<div>" * 5000 + "deep<p>down" + "</div>" * 5000: "deep down",
        "<article>" + "<p>word</p>" * 50_000: " ".join(["word"] * 50_000),
    }
    pages_df = _pages_frame(
        spark,
        [(f"http://host{i}.example.org", source) for i, source in enumerate(cases)],
    )
    assert _texts(pages_df) == list(cases.values())


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (1, None, None),
        (2, "no host", ""),
        *[(None, "http://example.org", "<p>twice")] * 2,
    ]
    pages_df = with_conflicting_columns(make_df(spark, rows, SCHEMAS["pages"]))
    expected = [
        (1, None, "", 0),
        (2, "no host", "", 0),
        *[(None, "http://example.org", "twice", 5)] * 2,
    ]
    assert to_sorted_tuples(extract_main_text(pages_df)) == expected
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_article_element_text_from_sample_pages(spark, sample_dir):
    for row in records(
        page_texts(spark, sample_dir).join(
            read_table(spark, sample_dir, "pages").drop("url"), "page_id"
        )
    ):
        article_html = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article_html)).split()
        )
