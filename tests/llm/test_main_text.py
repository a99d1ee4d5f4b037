"""Tests for main text extraction. The pages defined here, including their ads and comments, are synthetic."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies

from lendlake.llm.main_text import extract_main_text, main_text, find_text_regions
from lendlake.llm.queries import page_main_texts
from tests.llm.corpus import collect_by_id, generate_text
from tests.support import collect_sorted_rows, get_sample_data_path

BLOCKS = [
    "The title",
    "Hi.",
    generate_text(1, 60),
    "A.",
    "B.",
    "C.",
    "D.",
    generate_text(2, 50),
    "End.",
]
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>{BODY}"
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 3)}</a>' for n in range(12))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>reader {n}</b><p>{generate_text(50 + n, 70)}</p></div>" for n in range(6)
)
BLURB = generate_text(3, 12)
ARTICLE_WITHOUT_H1 = ARTICLE_HTML.replace("h1>", "h2>")
WIDGET = '<div class="elementor-widget"><div class="elementor-widget-container">{}</div></div>'

LAYOUTS = {
    "declared": f"""<header><h1>Site</h1>{BLURB}</header><nav>{MENU}</nav><main><article>{ARTICLE_HTML}
        <footer>{BLURB}</footer></article><section id="comments">{COMMENTS_HTML}</section></main><aside>{BLURB}</aside>""",
    "named": f"""<body class="has-sidebar"><div class="cookieNotice">{BLURB}</div><div class="post">{ARTICLE_HTML}</div>
        <div class="comment-list">{COMMENTS_HTML}</div><div id="footer">{BLURB}</div>""",
    "anonymous": f"""<div>{MENU}</div><div>{BLURB}</div><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div>
        <div><h3>More</h3>{MENU}</div><div>{BLURB}</div>""",
    "title apart": f"<div>{MENU}</div><div><h1>{BLOCKS[0]}</h1><div>{BODY}</div></div><div><p>{BLURB}</p></div>",
    "two headers": f"""<div id="header"><h1>Site</h1></div><div class="entry-header"><h1>{BLOCKS[0]}</h1>Share</div>
        <div>{BODY}</div>""",
    "divs as paragraphs": f"{MENU}<div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div><p>{BLURB}</p></div>",
    "line breaks": f"<div>{MENU}</div><div>{'<br><br>'.join(BLOCKS)}</div><div><p>{BLURB}</p></div>",
    "table": f"<table><tr><td>{MENU}<p>{BLURB}<td>{ARTICLE_HTML}<tr><td><p>{BLURB}</table>",
    "page-wide form": f"<form><div>{MENU}</div><div>{ARTICLE_HTML}</div></form><form>{BLURB}<button>Send</button></form>",
    "interrupted": "<article>"
    + ARTICLE_HTML.replace(
        "<p>C.",
        f'<div class="ad">{BLURB}</div><script>x="<p>no"</script>{MENU}<p hidden>no<p>C.',
    )
    + "</article>",
    "header in the article": f"<article><header><h1>{BLOCKS[0]}</h1><p>By someone</p></header>{BODY}</article>",
    "title before the article": f"<main><h1>{BLOCKS[0]}</h1><article>{BODY}</article></main>",
    "unmarked comments": f"<article>{ARTICLE_HTML}<section><h2>6 Comments</h2>{COMMENTS_HTML}</section></article>",
    "misleading names": f'<div class="post tag-social">{ARTICLE_HTML}</div><div id="comments">{COMMENTS_HTML}</div>'.replace(
        "<p>A.</p><p>B.</p>",
        '<h2 id="related-work">A.</h2><pre><span class="comment">B.</span></pre>',
    ),
    "teasers": f"<div>{ARTICLE_HTML}</div><div><article><p>{BLURB}</p></article></div>",
    "cut off": f"<nav>{MENU}</nav><article>{ARTICLE_HTML}<p><a hre",
    "comments open": f'<div>{MENU}</div><article class="post comments-open">{ARTICLE_WITHOUT_H1}</article><div>{BLURB}</div>',
    "page builder": MENU
    + "".join(map(WIDGET.format, re.split("(?=<p>Hi|<p>C|<p>End)", ARTICLE_HTML))),
    "blog widget": f'<div class="widget Blog">{ARTICLE_HTML.replace("h1>", "h3>")}</div><div><p>{BLURB}</p></div>',
    "form without a title": f"<form><div>{MENU}</div><div>{ARTICLE_WITHOUT_H1}</div></form>",
    "wrapper named after its sidebar": f'<h1>{BLOCKS[0]}</h1><div class="content-sidebar-wrap"><article>{BODY}',
    "sections named by their subject": "<article>"
    + ARTICLE_HTML.replace(
        "<p>A.</p>",
        '<section id="related-work"><p>A.</p></section><section id="binary-search">',
    ),
    "all of it named wrongly": f'<div>{MENU}</div><div class="sidebar">{ARTICLE_HTML}</div><div class="ad">{BLURB}</div>',
    "long comment in the article": f'<article>{ARTICLE_HTML}<div class="reader-comment-content">{generate_text(9, 900)}</div>',
    "advert before the last line": "<div>"
    + ARTICLE_HTML.replace("<p>End.", f'<div class="wp-ad-slot">{BLURB}</div><p>End.'),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == BLOCKS


def test_keeps_inline_elements_with_boilerplate_class_names():
    page = '<p>see <a href="/x" class="search-link">this study</a> for <span class="ad">more</span></p>'
    assert main_text(page) == "see this study for more"


def test_surge_threshold_controls_extracted_blocks():
    short_text = generate_text(7, 10)
    article_text = generate_text(8, 80)
    page = f"<div><p>{short_text}</p><div><p>{article_text}</p></div></div>"
    assert main_text(page) == article_text
    assert main_text(page, surge=50) == f"{short_text}\n{article_text}"


@given(
    strategies.lists(strategies.sampled_from([0, 0, 0, 1, 40, 120])),
    strategies.integers(1, 4),
)
def test_region_boundaries_match_reference_implementation(weights, window):
    window_sums = [
        sum(weights[line : line + window]) for line in range(len(weights) + 1)
    ]
    expected, region_start = [], None
    for line, window_sum in enumerate(window_sums):
        if (
            region_start is None
            and window_sum
            and window_sum >= min(100, max(window_sums))
        ):
            region_start = line + weights[line : line + window].index(
                max(weights[line : line + window])
            )
        elif region_start is not None and not window_sum:
            expected.append((region_start, line))
            region_start = None
    assert [
        (region.surges[0], region.dive)
        for region in find_text_regions(weights, window, 100)
        if region.surges
    ] == expected


def test_handles_html_entities_whitespace_and_inline_markup():
    page = """<TITLE>no</TITLE><!-- <p>no</p> --><P title="a>b"> caf&eacute; &amp;lt; un<B>bro</B>ken\n\t&#x41;&nbsp;
        1 < 2 <a href='/x'>a link</a><img alt="no"><style>p{}</style></P><ul><li>one<li>two</ul>"""
    assert main_text(page) == "café &lt; unbroken A 1 < 2 a link\none\ntwo"


@settings(max_examples=300, deadline=None)
@given(
    strategies.lists(
        strategies.sampled_from(
            re.findall(r"<[^>]*>|&|\"|<", "".join(LAYOUTS.values())) + ["text "]
        )
    )
)
def test_malformed_html_yields_trimmed_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_edge_case_and_very_large_pages(spark):
    paragraphs = [generate_text(n, 5) for n in range(30_000)]
    expected_by_page = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav>": "",
        f'<div class="ad">{BLURB}</div>': "",
        "plain text": "plain text",
        "<div>" * 30_000 + "deep": "deep",
        "x" + '<a b="' * 30_000: "x",
        "&#" + "9" * 9000 + ";": "�",
        "<p>" + "<p>".join(paragraphs): "\n".join(paragraphs),
    }
    rows = [(n, page, "old") for n, page in enumerate(expected_by_page)]
    pages_df = spark.createDataFrame(rows * 2, "n int, html string, text string")
    assert collect_sorted_rows(extract_main_text(pages_df), "n", "text") == sorted(
        [*enumerate(expected_by_page.values())] * 2
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_article_text_from_sample_pages(spark):
    result = collect_by_id(page_main_texts(spark, get_sample_data_path("sf0.1")))
    for page in pq.read_table(
        f"{get_sample_data_path('sf0.1')}/pages.parquet"
    ).to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert list(result[page["page_id"]].values()) == [
            page["page_id"],
            page["url"],
            text,
            len(text),
        ]
        assert main_text(page["html"].replace("article>", "div>")) == text
