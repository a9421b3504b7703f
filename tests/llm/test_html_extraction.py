"""Test main text extraction on synthetic sites with known article text."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spanbook.llm.html_extraction import extract_main_text, extract_page_text
from spanbook.llm.queries import page_texts
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import assert_same_rows, create_df


def assert_extracts(spark, cases):
    """Check the extracted text for each ``(page_id, url, html, expected_text)`` case."""
    pages_df = create_df(spark, cases, "page_id bigint, url string, html string")
    expected = [(page_id, url, text) for page_id, url, _, text in cases]
    assert_same_rows(extract_main_text(with_clashing_columns(pages_df)), expected)


def test_query_returns_article_text(spark, medium_tables):
    expected = []
    for page_id, url, source in medium_tables.rows("pages"):
        article = re.search("<article>(.*)</article>", source, re.S)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, medium_tables.folder), expected)


def test_removes_unmarked_boilerplate_per_host(spark, shuffled_lookups):
    def make_case(page_id, host, is_known_host):
        lines = [generate_text(page_id, 30), generate_text(-page_id - 1, 30)]
        lines += ["A line that many articles quote."] * (page_id % 3 == 0)
        template = ["Welcome!", f"Offer {page_id % 4}", "All rights reserved."]
        source = (
            f"<div id=x{page_id}>{template[0]}</div><p>{lines[0]}<div class=q>{template[1]}</div>"
            f"<p>{'<p>'.join(lines[1:])}<p><i>{template[2]}</i>"
        )
        all_lines = [template[0], lines[0], template[1], *lines[1:], template[2]]
        text = "\n".join(lines if is_known_host else all_lines)
        return page_id, f"https://{host}/{page_id}", source, text

    site_cases = [
        make_case(n, "Site.example:80" if n % 2 else "site.example", True)
        for n in range(24)
    ]
    assert_extracts(
        spark,
        [*site_cases, make_case(24, "other.example", False), make_case(25, "", False)],
    )


def test_removes_unmarked_rotating_blocks_even_at_low_frequency(
    spark, shuffled_lookups
):
    def make_case(page_id):
        body = generate_text(page_id, 30)
        quote = f"Quote {page_id % 20}"
        source = (
            f"<article><p>{body}<div>Offer {page_id % 20}</div><p>{quote}</article>"
        )
        return page_id, "//a.example", source, f"{body}\n{quote}"

    text = generate_text("reprinted", 50)
    reprints = [
        (
            n,
            "//a.example",
            f"<h1>Issue {n}</h1><div><p>{text}</div>",
            f"Issue {n}\n{text}",
        )
        for n in range(240, 252)
    ]
    assert_extracts(spark, [*map(make_case, range(240)), *reprints])


def test_block_frequency_includes_blocks_marked_as_boilerplate(spark):
    def make_case(page_id):
        body = generate_text(page_id, 30)
        css_class = "ad" if page_id else "x"
        source = f"<article><p>{body}<div class={css_class}>Buy now</div></article>"
        return page_id, "//a.example", source, body

    assert_extracts(spark, [*map(make_case, range(6))])


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    text = generate_text("copied", 50)
    duplicates = [
        (n, "//a.example", f"<nav>{n}</nav><div><p>{text}</div>", text)
        for n in range(9)
    ]
    near_duplicates = [
        (
            n,
            "//b.example",
            f"<article><p>{text}<p>edit {n}</article>",
            f"{text}\nedit {n}",
        )
        for n in range(9)
    ]
    assert_extracts(spark, duplicates + near_duplicates)


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 100_000)
    assert_extracts(spark, [])
    assert_extracts(
        spark,
        [
            (None, None, None, ""),
            (1, "no url", "", ""),
            *[(2, "http://a.example", "plain  text", "plain text")] * 4,
            (3, "http://a.example", "<div><b>" * 20_000 + long_text, long_text),
            (4, "http://a.example", "<nav>only a menu</nav>", ""),
        ],
    )


ARTICLE_HTML = (
    "<h1>Title</h1><p>The first paragraph of it.</p><p>And the second one.</p>"
)
ARTICLE_TEXT = "Title\nThe first paragraph of it.\nAnd the second one."


@pytest.mark.parametrize(
    "source",
    [
        f"<title>t</title><script>'</p><p>x'</script><style>p{{}}</style><!-- <p>y -->{ARTICLE_HTML}",
        f"<header><h1>Site</h1></header><main>{ARTICLE_HTML}</main><div>Imprint</div>",
        f"<article>{ARTICLE_HTML}<aside>a</aside><div class='ad-slot'>b</div><p hidden>c</article>",
        f"<article>{ARTICLE_HTML}</article><div id=comments><article>{'blah ' * 99}</article></div>",
        f"<form><div class='sidebar-left'><nav>menu</nav><article>{ARTICLE_HTML}</article></div></form>",
        f"<div class=cookieNotice>a</div><div class=x>{ARTICLE_HTML}</div><div><p>A reader says</div>",
        f"<ul><li><a href=/>Home</a><li><a href='a>b'>More</a></ul>{ARTICLE_HTML}<footer>c",
        f"<TABLE><TR><TD><A HREF=/>Home</A><TD>{ARTICLE_HTML}<TR><TD>(c)</TABLE>",
        f"<div>{ARTICLE_HTML}</div><article><p>A teaser</article>",
        f"<form><div id=header><h1>Site</h1></div><div class=post>{ARTICLE_HTML}</div></form>",
        f"<article><div class=header>{ARTICLE_HTML.replace('<p>', '</div><p>', 1)}</article>",
    ],
)
def test_excludes_non_content_elements(source):
    assert extract_page_text(source) == ARTICLE_TEXT


def test_decodes_entities_and_emits_one_line_per_block():
    source = "<article>a &lt;b&gt;\n c<b>d</b> &#233;&amp;amp; 1 < 2<br>e<ul><li>f<li> g </ul></i>h"
    assert extract_page_text(source) == "a <b> cd é&amp; 1 < 2\ne\nf\ng\nh"
    assert (
        extract_page_text("<pre>x = 1 <span class=comment># why</span></pre>")
        == "x = 1 # why"
    )


HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <a> </a> <h1> <li> <td> <header> <article> <nav>".split()
)
HTML_FRAGMENTS += '<!-- < > " = x &#'.split()


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30))
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line and line == line.strip()
        for line in extract_page_text("".join(fragments)).splitlines()
    )
