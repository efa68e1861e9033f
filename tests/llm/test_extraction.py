"""Tests for main-text extraction on synthetic sites."""

from __future__ import annotations

import html
import math
import re
from random import Random

import pytest

from shoptrail.llm import queries
from shoptrail.llm.extraction.outline import parse_outline
from shoptrail.llm.extraction.pruning import select_main_text
from shoptrail.llm.extraction.style_tree import extract_main_text, aggregate_node_stats
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df

PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a &amp;\n b&#33;<p>un<b>closed<br>next</p>tail",
            "a & b! unclosed next tail",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->text',
            "text",
        ),
        ("<header>site</header><nav>menu</nav><p>text</p><footer>end</footer>", "text"),
        (
            "<article><header><h1>Title</h1></header><p>text</article><p>outside",
            "Title text",
        ),
        (
            '<article><p>text <span class="ad">buy</span></p><div id="comments"><p>hi',
            "text",
        ),
        ("<p>text</p><form><p>Name</p><input><button>Go</button></form>", "text"),
        ('<p>text<p hidden>no<p style="display: none">no<p>more', "text more"),
        (
            '<form><div class="sidebar-layout"><main>text</main><aside>no</aside>',
            "text",
        ),
        (
            '<div class="has-sidebar">text</div><ul><li><a href="/">Home</a></ul>',
            "text",
        ),
        ("<aside><article><h1>teaser</h1></article></aside><div>text</div>", "text"),
        ("<table><tr><td>one<td>two<tr><td>three</table>", "one two three"),
        ("</div>1 < 2 <![odd]>and<a href=", "1 < 2 and"),
        ("<nav>only a menu</nav>", ""),
        (
            '<form><div class="header"><h1>Site</h1></div><div><p>text</div></form>',
            "text",
        ),
        ("<article><p>text</p><article><p>a longer reply</article></article>", "text"),
        (
            "<section><p>long one</section><section><p>two<div>three</section>",
            "long one two three",
        ),
        (
            '<div><p>a</p><div class="code">long listing</div><ol><li>b</ol>',
            "a long listing b",
        ),
        ("<div>long one</div><div>two</div><ul><li>three</ul>", "long one two three"),
    ],
)
def test_single_page_extraction_uses_markup_heuristics(page, expected):
    assert select_main_text(parse_outline("host", page), {}, 0.75, 0.4) == expected


@pytest.mark.parametrize("max_shipped_nodes", [1_000, 0])
def test_learns_site_template_without_semantic_markup(spark, max_shipped_nodes):
    rng = Random(1)
    tagline = random_text(rng, 12)
    legal_notice = random_text(rng, 200)
    ads = [random_text(rng, 15) for _ in range(3)]
    rows, expected = [], []
    for page_id in range(40):
        blocks = [
            random_text(rng, 5),
            *(random_text(rng, 25) for _ in range(rng.randint(1, 5))),
        ]
        article = f"<h1>{blocks[0]}</h1>" + "".join(
            f"<p>{block}</p>" for block in blocks[1:]
        )
        parts = (
            tagline,
            rng.choice(ads),
            article,
            f"<p>{legal_notice} {page_id} views</p>",
        )
        page = "".join(f"<div>{part}</div>" for part in parts)
        url = f"{rng.choice(['https://News.example', 'http://news.example:80'])}/{page_id}"
        rows.append((page_id, url, page))
        expected.append((page_id, url, " ".join(blocks)))
    rows.append((99, "https://other.example/", f"<div>{tagline}</div>"))
    expected.append((99, "https://other.example/", tagline))
    pages = make_df(spark, rows, PAGE_SCHEMA)
    assert_same_rows(
        extract_main_text(pages, max_shipped_nodes=max_shipped_nodes), expected
    )


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="c1">{story}</div><div class="c2">{thread}</div>',
        "<div><div>{story}</div><div>{thread}</div></div>",
        "<main><article>{story}</article><section>{thread}</section></main>",
        "<table><tr><td>{story}<tr><td>{thread}</table>",
    ],
)
def test_removes_unmarked_comments_even_when_longer_than_article(spark, layout):
    rng = Random(3)
    rows, expected = [], []
    for page_id in range(12):
        title = random_text(rng, 4)
        text = random_text(rng, 3 + 20 * page_id)
        replies = (
            f"<div><p>{random_text(rng, 30)}</p></div>" for _ in range(3 - page_id % 4)
        )
        page = layout.format(
            story=f"<h1>{title}</h1><p>{text}</p>", thread="".join(replies)
        )
        rows.append((page_id, f"http://blog.example/{page_id}", page))
        expected.append((page_id, f"{title} {text}"))
    assert_same_rows(
        extract_main_text(make_df(spark, rows, PAGE_SCHEMA)).drop("url"), expected
    )


def test_node_importance_is_computed_from_entropy(spark):
    rows = [
        (7, style, [(1, 30), (10 + page, 10)])
        for page, style in enumerate((1, 1, 2, 3))
    ]
    schema = "node long, style long, blocks array<struct<hash: long, size: long>>"
    node_stats = aggregate_node_stats(make_df(spark, [*rows, (8, 1, [])], schema))
    assert_same_rows(node_stats, [(7, 3, 0.75, 1 - 30 / 70 * math.log(4, 6), 70)])


def test_parses_numeric_character_references_of_any_length():
    page = f"<p title='&#{'9' * 5_000};'>&#{'0' * 5_000}65; &#{'1' * 5_000}; &#{'0' * 9};</p>"
    assert [block for _, block in parse_outline("", page).blocks] == ["A \ufffd \ufffd"]


def test_handles_edge_case_rows(spark):
    long_text = random_text(Random(2), 100_000)
    duplicate_html = "<p>the same</p>"
    rows = [
        (1, "x", None),
        (2, None, ""),
        (None, None, "plain"),
        (4, "", "<div>" * 5_000 + long_text),
    ]
    pages = with_conflicting_columns(
        make_df(
            spark, [*rows, *[(5, "http://a.example", duplicate_html)] * 9], PAGE_SCHEMA
        )
    )
    expected = [
        (1, ""),
        (2, ""),
        (None, "plain"),
        (4, long_text),
        *[(5, "the same")] * 9,
    ]
    assert_same_rows(extract_main_text(pages).drop("url"), expected)
    assert extract_main_text(make_df(spark, [], PAGE_SCHEMA)).count() == 0


def test_extracts_exact_article_text_from_sample_pages(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    pages = queries.read_table(spark, data_dir, "pages").drop("url")
    for row in (
        queries.page_texts(spark, data_dir).join(pages, "page_id", "right").collect()
    ):
        article = re.search("<article>.*</article>", row.html, re.DOTALL)[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (row.text, row.n_chars) == (text, len(text))
