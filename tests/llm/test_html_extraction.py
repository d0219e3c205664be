"""Tests for extracting the main text from HTML pages. All sites, notices and reader comments are synthetic."""

import re
from html import unescape

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terrace.llm import jobs
from terrace.llm.html_extraction import (
    TemplateRule,
    extract_main_text,
    compute_page_support,
)
from terrace.llm.kernels.arrays import lengths_to_offsets
from terrace.llm.kernels.markup import ParsedPage
from tests.llm.texts import generate_words
from tests.support import to_multiset, make_df

PAGES_SCHEMA = "page_id long, url string, html string"


def sentence(seed, n_words=20):
    return " ".join(generate_words(n_words, seed))


def run_extraction(spark, pages, **options):
    pages_df = make_df(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    extracted_df = extract_main_text(
        pages_df.selectExpr("*", "1 AS host", "2 AS text", "3 AS part"), **options
    )
    return [row.text for row in sorted(extracted_df.collect())]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d&amp;e&#33; &lt;p&gt;<p>next<br>line",
            ["a bc d&e! <p>", "next", "line"],
        ),
        (
            '<SCRIPT>if (a<b) w("</p>")</ScRiPt><style>p{}</style><!-- <p>no</p> -->yes',
            ["yes"],
        ),
        ('<a title="1 > 0" href=x>1 < 2</a></div></b>', ["1 < 2"]),
        (
            "<p>a<span class='ad'>buy</span> b<button>go</button><svg/> c<i hidden>d</i>",
            ["a b c"],
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e", list("abcde")),
        ("kept<script>never closed", ["kept"]),
        ("kept<p class='never closed", ["kept"]),
        ("<div>" * 20_000 + "deep" + "<" * 20_000, ["deep" + "<" * 20_000]),
    ],
    ids=range(8),
)
def test_parses_html_into_blocks(html, blocks):
    assert [block.text for block in ParsedPage(html).blocks] == blocks


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    pages=st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=15), min_size=1, max_size=6
    )
)
def test_page_support_counts_pages_sharing_a_substring(pages):
    def reference_support(page, pos):
        ngrams = (
            bytes(page[start : start + 3])
            for start in range(max(pos - 2, 0), min(pos + 1, len(page) - 2))
        )
        return max(
            (sum(ngram in bytes(other) for other in pages) for ngram in ngrams),
            default=1,
        )

    actual = compute_page_support(
        np.concatenate(pages),
        lengths_to_offsets([len(page) for page in pages]),
        np.arange(len(pages)),
        3,
    )
    assert actual.tolist() == [
        reference_support(page, pos) for page in pages for pos in range(len(page))
    ]


@pytest.mark.parametrize("part_bytes", [1 << 20, 20_000])
def test_removes_repeated_boilerplate_without_semantic_markup(spark, part_bytes):
    def make_page(number):
        parts = (
            sentence("menu"),
            sentence(number),
            sentence(f"advert {number % 2}"),
            f"{sentence('foot')} {number}",
        )
        return f"https://User@Plain.example:80/{number}", "".join(
            f"<div>{part}</div>" for part in parts
        )

    other_host_page = ("https://other.example/", f"<div>{sentence('menu')}</div>")
    actual = run_extraction(
        spark, [*map(make_page, range(150)), other_host_page], part_bytes=part_bytes
    )
    assert actual == [*map(sentence, range(150)), sentence("menu")]


@pytest.mark.parametrize("part_bytes", [1 << 20, 5000, 300])
def test_counts_pages_per_host_regardless_of_partitioning(spark, part_bytes):
    def make_blocks(number):
        return [
            sentence(number),
            *[sentence("on six")] * (number < 6),
            *[sentence("on five")] * (number > 52),
        ]

    def make_page(number):
        return "http://a.example/", "".join(
            f"<div>{block}</div>" for block in make_blocks(number)
        )

    # There are 60 distinct pages, including the empty and short ones, so the template threshold is six.
    # Duplicate pages must not push the block that appears on five pages over that threshold.
    page_numbers = [*range(58), *[57] * 30]
    pages = [
        *map(make_page, page_numbers),
        ("http://a.example/", None),
        ("http://a.example/", "short"),
    ]
    expected = [
        "\n".join(block for block in make_blocks(number) if block != sentence("on six"))
        for number in page_numbers
    ]
    actual = run_extraction(
        spark, pages, rule=TemplateRule(share=0.1), part_bytes=part_bytes
    )
    assert actual == [*expected, "", "short"]


def test_identifies_article_element_by_unique_text(spark):
    def make_page(number):
        article = f"<h1>Title {number}</h1><p>{sentence(number, 60)}</p><p>{sentence(f'quote {number // 2}')}</p>"
        comment = f"<div><p>{sentence(f'remark {number}')}</p></div>"
        header = f"<div><h1>Site</h1>{sentence('terms', 200)}</div>"
        return f"http://a.example/{number}", f"{header}<div>{article}</div>{comment}"

    expected = [
        f"Title {n}\n{sentence(n, 60)}\n{sentence(f'quote {n // 2}')}"
        for n in range(10)
    ]
    assert run_extraction(spark, list(map(make_page, range(10)))) == expected


def test_removes_boilerplate_but_preserves_duplicated_article_text(spark):
    def make_page(host, number, *paragraphs):
        article = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        return (
            f"http://{host}/{number}",
            f"<p>Visitor {number}</p><article>{article}</article>",
        )

    articles = [sentence(number // 2, 50) for number in range(12)]
    pages = [
        make_page("news.example", number, text, sentence("follow us"))
        for number, text in enumerate(articles)
    ]
    mirrors = [make_page("mirror.example", number, articles[0]) for number in range(8)]
    assert run_extraction(spark, pages + mirrors) == articles + articles[:1] * 8


def test_falls_back_to_markup_for_single_page_hosts(spark):
    html = """<body class="ads"><form><header><h1>Site</h1></header><div id="cookie-notice">We use cookies</div>
        <div class="has-sidebar"><article><header><h1>Title</h1></header><p>The whole story, told at a length that
        outweighs all the rest of the page, as stories do.</p><div class="ad-slot">Buy</div><form>Sign up</form>
        <section class="comments"><article>First!</article></section></article>
        <aside><article>Teaser</article></aside></div><footer>Imprint</footer></form>"""
    minimal_html = "<header>Site</header><a href=/>Home</a> | <a href=/x>More</a><p>Just <a href=/y>a</a> note</p>"
    assert run_extraction(
        spark, [("http://a.example", html), ("http://b.example", minimal_html)]
    ) == [
        "Title\nThe whole story, told at a length that outweighs all the rest of the page, as stories do.",
        "Just a note",
    ]


def test_returns_one_row_per_edge_case_page(spark, many_blocks):
    long_text = sentence(1, 200_000)
    duplicate_text = sentence(2)
    rows = [
        (1, None, None),
        (None, "no url", ""),
        (2, "http://a.example", "<p> </p>"),
        (3, None, f"<p>{long_text}"),
    ]
    rows += [(4, "http://b.example", duplicate_text)] * 2
    expected = (
        (page_id, url, text)
        for (page_id, url, _), text in zip(
            rows, ["", "", "", long_text, duplicate_text, duplicate_text]
        )
    )
    assert to_multiset(
        extract_main_text(make_df(spark, rows, PAGES_SCHEMA))
    ) == to_multiset(expected)
    assert run_extraction(spark, []) == []


def test_returns_one_row_per_edge_case_page_when_hosts_are_split(spark, many_blocks):
    long_text = sentence(1, 50_000)
    duplicate_text = sentence(2)
    blank_rows = [
        (None, "http://blank.example", html) for html in (None, "", "<p> </p>")
    ] * 400
    rows = [
        *blank_rows,
        (1, None, long_text),
        *((page_id, None, duplicate_text) for page_id in range(40)),
    ]
    expected = [(page_id, url, "" if url else html) for page_id, url, html in rows]
    assert to_multiset(
        extract_main_text(make_df(spark, rows, PAGES_SCHEMA), part_bytes=1024)
    ) == to_multiset(expected)


def test_job_extracts_article_from_each_page(spark, data_dir):
    def extract_article(html):
        article_html = "".join(
            re.findall("<article>(.*)</article>", html or "", re.DOTALL)
        )
        blocks = (
            " ".join(unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        return text, len(text)

    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    expected = (
        (page["page_id"], page["url"], *extract_article(page["html"])) for page in pages
    )
    assert to_multiset(jobs.page_texts(spark, data_dir)) == to_multiset(expected)
