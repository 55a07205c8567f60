"""Tests for main text extraction across page layouts. All pages are synthetic."""

from __future__ import annotations

import html
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import prose, add_conflicting_columns
from tickerloom.llm.dom import parse
from tickerloom.llm.main_text import (
    composite_density,
    densest_subtree,
    main_text,
    with_main_text,
)
from tickerloom.llm.queries import page_texts, read_table
from tickerloom.session import create_literal_df

LINKS_HTML = "".join(f'<li><a href="/{n}">{prose(n, 3)}</a>' for n in range(8))
USER_COMMENTS_HTML = "".join(
    f'<div><a href="/u">user{n}</a><p>{prose(n, 25)}</p></div>' for n in range(20, 24)
)
BLOCKS = ["A headline", prose(1, 60, 60), "Brief.", prose(2, 50, 50), prose(3, 70, 70)]
HEADLINE, *PARAGRAPHS = f"<h1>{BLOCKS[0]}</h1>", *(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
BODY = "".join(PARAGRAPHS)

ARTICLES = {
    "article": f"<article>{HEADLINE}{BODY}</article>",
    "own header": f"<article><header>{HEADLINE}</header><div>{BODY}</div></article>",
    "plain division": f"<div>{HEADLINE}{BODY}</div>",
    "headline outside": f"<div>{HEADLINE}<div><div>{BODY}</div></div></div>",
    "wrapped headline": f"<div><div>{HEADLINE}</div><div>{BODY}</div></div>",
    "split by an advert": (
        f'<div>{HEADLINE}<div class="part">{"".join(PARAGRAPHS[:2])}</div>'
        '<div class="ad-slot">Buy now</div>'
        f'<div class="part">{"".join(PARAGRAPHS[2:])}</div></div>'
    ),
    "paragraphs as divisions": f"<div>{HEADLINE}{BODY.replace('p>', 'div>')}</div>",
    "wrapped paragraphs": f"<div>{HEADLINE}<div>{'</div><div>'.join(PARAGRAPHS)}</div></div>",
    "misleading wrapper": f'<div class="sidebar-right"><article>{HEADLINE}{BODY}</article></div>',
    "links inside": f"<div>{HEADLINE}{BODY}<div>More<ul>{LINKS_HTML}</ul></div></div>",
    "line breaks": f"<div>{HEADLINE}{'<br><br>'.join(BLOCKS[1:])}</div>",
    "page builder": f'<article>{HEADLINE}<div class="maker-widget-box">{BODY}</div></article>',
    "comments inside": f"<article>{HEADLINE}<div>{BODY}</div><div>{USER_COMMENTS_HTML}</div></article>",
    "open paragraphs": f"<div>{HEADLINE}{BODY.replace('</p>', '<b>')}</div>",
}
PAGE_TEMPLATES = {
    "nothing": "{}",
    "elements": (
        f"<header><h1>Site</h1><nav>{LINKS_HTML}</nav></header><main>{{}}</main>"
        f"<aside>{prose(9, 900)}</aside>"
        f"<form><label>Mail</label><input></form><footer>{prose(8, 30)}</footer>"
    ),
    "labels": (
        f'<div class="has-sidebar"><div id="cookieNotice">{prose(7, 40)}</div>{{}}'
        f'<div class="comments">{USER_COMMENTS_HTML * 9}</div></div>'
    ),
    "no labels": (
        f"<div><ul>{LINKS_HTML}</ul></div><div><p>{prose(7, 20)}</p></div>"
        f"<div>{{}}<div><h3>Replies</h3>{USER_COMMENTS_HTML}</div><div><ul>{LINKS_HTML}</ul></div></div>"
        "<p>Small print</p>"
    ),
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{{}}<tr><td>Small print</table>",
    "form around all": "<form>{}</form>",
}
TAGS = re.findall("<[^>]*>", "".join([*ARTICLES.values(), *PAGE_TEMPLATES.values()]))


@pytest.mark.parametrize("article", ARTICLES)
@pytest.mark.parametrize("surroundings", PAGE_TEMPLATES)
def test_extracts_full_article_without_boilerplate(article, surroundings):
    page = PAGE_TEMPLATES[surroundings].format(ARTICLES[article])
    assert main_text(page).split("\n") == BLOCKS


@pytest.mark.parametrize("surroundings", PAGE_TEMPLATES)
@pytest.mark.parametrize("whole", ["article", "div"])
@pytest.mark.parametrize(
    "naming", ["section id", "section class", "div id", "div class"]
)
def test_keeps_content_sections_with_boilerplate_like_names(
    surroundings, whole, naming
):
    blocks, sections = [BLOCKS[0]], ""
    for index, topic in enumerate(
        ["intro", "related-work", "side-effects", "binary-search"]
    ):
        paragraphs = [prose(10 * index + n, 40, 40) for n in range(4)]
        blocks += [topic, *paragraphs]
        sections += f'<{naming}="{topic}"><h2>{topic}</h2><p>{"<p>".join(paragraphs)}</{naming}>'
    page = PAGE_TEMPLATES[surroundings].format(
        f"<{whole}>{HEADLINE}{sections}</{whole}>"
    )
    assert main_text(page).split("\n") == blocks


@pytest.mark.parametrize("whole", ["article", "div"])
@pytest.mark.parametrize("heading", ["h2", "h3"])
@pytest.mark.parametrize(
    "wrapper",
    ['div class="content-sidebar-wrap"', 'div class="widget Blog"', "form", "aside"],
)
def test_keeps_densest_subtree_inside_boilerplate_wrapper(whole, heading, wrapper):
    article = f"<{whole}>{HEADLINE.replace('h1', heading)}{BODY}</{whole}>"
    sidebar = f'<div class="sidebar">{prose(5, 30)}</div>'
    footer = f"<footer>{prose(6, 30)}</footer>"
    page = f"<ul>{LINKS_HTML}</ul><{wrapper}>{article}{sidebar}</{wrapper}>{footer}"
    assert main_text(page).split("\n") == BLOCKS


def random_tree(rng: random.Random, depth: int) -> list | tuple[int, int]:
    """Generate a list of subtrees, or a leaf paragraph as (plain, linked) character counts."""
    if not depth or rng.random() < 0.3:
        return rng.randint(2, 300), rng.choice([0, 0, rng.randint(1, 200)])
    return [random_tree(rng, depth - 1) for _ in range(rng.randint(1, 4))]


def render_html(
    tree: list | tuple[int, int], name: str, elements: dict[str, list[str]]
) -> str:
    """Render a tree as HTML, recording each element's child markup in ``elements`` by CSS class."""
    if isinstance(tree, tuple):
        elements[name] = [
            "x" * tree[0] + (f"<a href=/>{'y' * tree[1]}</a>" if tree[1] else "")
        ]
    else:
        elements[name] = [
            render_html(child, f"{name}-{n}", elements) for n, child in enumerate(tree)
        ]
    return f"<div class={name}>{''.join(elements[name])}</div>"


@pytest.mark.parametrize("seed", range(40))
def test_densest_subtree_maximises_reference_density_sum(seed):
    elements = {}
    page = render_html(random_tree(random.Random(seed), 4), "n", elements)

    def reference_density(markup: str) -> float:
        plain, linked, links = map(markup.count, ["x", "y", "<a"])
        chars = plain + linked
        tags = max(links + markup.count("<div", 1), 1)
        expected_linked = (
            max(page.count("y"), 1) / (page.count("x") + page.count("y")) * chars
        )
        base = math.log(max(chars / plain * linked + expected_linked, 1) + math.e)
        return (
            chars
            / tags
            * math.log(max(chars / max(linked, 1) * tags / max(links, 1), 2), base)
        )

    sums = {
        name: sum(map(reference_density, parts))
        for name, parts in (elements | {"": [page]}).items()
    }
    assert sums[densest_subtree(parse(page)).css_class] == pytest.approx(
        max(sums.values())
    )


def test_density_finds_articles_without_semantic_markup(spark, medium_dir, monkeypatch):
    pages = [row.html for row in read_table(spark, medium_dir, "pages").collect()]
    articles = {page: text for page in pages if len(text := main_text(page)) > 500}

    def compute_match_rate() -> float:
        stripped = (
            re.sub(r"<(/?)(article|nav|footer|div)[^>]*", r"<\1div", page)
            for page in articles
        )
        texts = (main_text(page.replace("h1>", "p>")) for page in stripped)
        return sum(map(str.__eq__, texts, articles.values())) / len(articles)

    assert compute_match_rate() >= 0.99
    monkeypatch.setattr("tickerloom.llm.main_text.composite_density", lambda *_: 1.0)
    assert compute_match_rate() < 0.9


def test_composite_density_matches_hand_computed_value():
    body, div, *_ = parse(
        '<div><p>0123456789</p><p>01234<a href="/">56789</a></p></div>01234'
    )
    base = math.log(20 / 15 * 5 + 5 / 25 * 20 + math.e)
    assert composite_density(div, body) == pytest.approx(
        20 / 3 * math.log(20 / 5 * 3 / 1, base)
    )


def test_strips_markup_decodes_entities_and_normalises_whitespace():
    page = """<title>No</title><style>p{}</style><article><!-- <p>no --><script>"</p>no"</script>
        <p> Fish &amp;\n\t<i>ch</i>ips&nbsp;&#233;&lt;b&gt;<br>next
        <a href="/">link</a><span hidden>no</span>
        <ul><li>one<li>two</ul><div style="display: none">no</div>
        <div><button>no</div>end</article>"""
    assert main_text(page) == "Fish & chips é<b> next link\none\ntwo\nend"


def test_density_tie_selects_first_subtree():
    first, second = (f"<div>{f'<p>{letter * 200}</p>' * 3}</div>" for letter in "ab")
    assert main_text(f"<ul>{LINKS_HTML}</ul>{first}{second}").split() == ["a" * 200] * 3


@settings(max_examples=2000)
@given(
    st.lists(
        st.sampled_from(TAGS) | st.sampled_from(["word ", "<", "<![", "&#", "<!--"])
    )
)
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n"))


def test_with_main_text_handles_edge_case_pages(spark):
    long_text = prose(1, 100_000)
    pages = {
        None: "",
        "": "",
        f"<nav>{LINKS_HTML}</nav><footer>Small print</footer>": "",
        "bare text": "bare text",
        "<div>" * 20_000 + "deep down": "deep down",
        "<p>" + long_text.replace("\n", "<p>"): long_text,
    }
    pages_df = create_literal_df(
        spark,
        [(None, page, "old") for page in pages] * 2,
        "page_id int, html string, text string",
    )
    rows = with_main_text(add_conflicting_columns(pages_df)).collect()
    assert [row.text for row in rows] == [*pages.values()] * 2
    assert with_main_text(pages_df.limit(0)).collect() == []


def test_page_texts_returns_article_for_each_page(spark, medium_dir):
    expected = set()
    for row in read_table(spark, medium_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.add((row.page_id, row.url, text, len(text)))
    assert set(map(tuple, page_texts(spark, medium_dir).collect())) == expected
