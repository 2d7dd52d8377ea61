"""Test main text extraction on synthetic HTML pages with known article content."""

import pytest

from querytoll.llm.html_text import (
    find_dense_ranges,
    extract_main_text,
    extract_main_blocks,
)
from tests.llm.samples import LONG_TEXT, collect_by_id, random_words

BLOCKS = [
    "Title",
    " ".join(random_words(1, 80)),
    "Short.",
    " ".join(random_words(2, 60)),
    "End.",
]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{i}">Link {i}</a>' for i in range(30)) + "</ul>"
)
OTHER = " ".join(random_words(3, 25))
LONG_PROSE = " ".join(random_words(4, 400))
BOILERPLATE_HTML = (
    f'<div><div class="ad">{OTHER}</div></div>{LINKS}<form>{OTHER}</form><p hidden>x'
)

LAYOUTS = {
    "elements": f"<header>{LONG_PROSE}</header><nav>{LINKS}</nav><article>{ARTICLE}</article><aside>{LONG_PROSE}</aside>",
    "names": f'<div class="cookieBanner">{LONG_PROSE}</div><div>{ARTICLE}</div><div id="user-comments"><p>{LONG_PROSE}</div>',
    "no hints": f"<div><div>{LINKS}</div></div><div><div>{ARTICLE}</div></div><div><div>{OTHER}</div></div>",
    "boxes side by side": f"<div>{OTHER}</div><div>{ARTICLE}</div><div><h3>More</h3><p>{OTHER}</div>",
    "table": f"<table><tr><td>{OTHER}<td>{ARTICLE}<td>{OTHER}<br>{OTHER[:20]}</table>",
    "a box per block": f"{OTHER}<div>{''.join(f'<div>{block}</div>' for block in BLOCKS)}</div>{OTHER}",
    "unmarked text outside": f"<p>{LONG_PROSE}</p><main>{ARTICLE}</main>{LONG_PROSE}",
    "comments": f'<article>{ARTICLE}<section class="comments"><article>{LONG_PROSE}</article></section></article>',
    "teaser": f"<article>{ARTICLE}</article><article>{OTHER}</article>",
    "page in a form": f'<body class="ads"><form><div class="has-sidebar"><article>{ARTICLE}</article></div></form>',
    "furniture inside": "<article>{}</article>".format(
        ARTICLE.replace("<p>End", f"{BOILERPLATE_HTML}<p>End")
    ),
    "header of the article": "<article><header>{}</article>".format(
        ARTICLE.replace("</h1>", "</header>")
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        extract_main_blocks(
            f"<html><head><title>Tab</title></head>{LAYOUTS[layout]}<footer>{OTHER}"
        )
        == BLOCKS
    )


def test_dense_ranges_span_from_density_rise_to_drop():
    weights = [9, 0, 0, 0, 1, 100, 0, 0, 2, 0, 0, 0, 30, 30, 0, 0, 0, 49]
    assert list(find_dense_ranges(weights, window=3, surge=0.5)) == [(4, 9), (12, 14)]
    assert list(find_dense_ranges([0, 0], window=3, surge=0.5)) == []


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a &amp;lt; b &#233;&#x1F600;&nbsp;\n c < d</p>", ["a &lt; b é😀 c < d"]),
        (
            "<P>un<B>bro</b>ken <a href=x>link</a><br>next<p><b>open<p>on",
            ["unbroken link", "next", "open", "on"],
        ),
        (
            '<p title="a>b">x<!-- <p>no --></p><script>s="</p>"</script><style>p{}</style>y',
            ["x", "y"],
        ),
        (
            '</div></nav><p>x<svg class="icon"/>y<img alt="z"></p><script>never closed',
            ["xy"],
        ),
        ('<h2 id="related-work">Related work</h2>', ["Related work"]),
    ],
)
def test_strips_markup_and_decodes_entities(markup, blocks):
    assert extract_main_blocks(markup) == blocks


@pytest.mark.parametrize(
    "unit", ["<div>", "</div>", "<a ", '<a b="', "<!--", "<script>", "<", "<p><b>"]
)
def test_parses_malformed_markup_in_linear_time(unit):
    assert len(extract_main_blocks(unit * 100_000)) <= 1


def test_handles_edge_case_pages(spark):
    html_texts = [
        None,
        "",
        "<nav>only</nav>",
        "<p>é😀",
        "<p>é😀",
        f"<article>{LONG_TEXT}<p>end</article>",
    ]
    pages = spark.createDataFrame(
        list(enumerate(html_texts)), "page_id bigint, html string"
    ).selectExpr("*", "1 AS text")
    expected = (
        [("", 0)] * 3 + [("é😀", 2)] * 2 + [(f"{LONG_TEXT} end", len(LONG_TEXT) + 4)]
    )
    assert (
        collect_by_id(extract_main_text(pages), "text", "n_chars", key="page_id")
        == expected
    )
    assert extract_main_text(pages.filter("page_id < 0")).collect() == []
