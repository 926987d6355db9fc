"""Tests for main text extraction across page layouts. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmill.llm.main_text import extract_main_text, with_main_text
from tests.llm.corpus import with_conflicting_columns
from tests.llm.layouts import PageBuilder
from tests.support import make_df, collect_sorted

ONE = "The river rose overnight, and by morning the lower town was under water. Nobody was hurt."
SECOND_PARAGRAPH = "Engineers say the old dam, built in 1931, held better than expected. Repairs start in May."
COMMENT_HTML = "<p>I was there, and honestly, it was much worse than this. Why does nobody say so?</p>"
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
BODY_HTML = f"<h1>Flood</h1><p>{ONE}</p><h2>The dam</h2><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Flood\n\n{ONE}\n\nThe dam\n\n{SECOND_PARAGRAPH}"

PAGES = {
    "semantic": f"""<header><h1>The Daily</h1><p>All the news, every day.</p></header>
        <nav>{MENU_HTML}</nav><main><article>{BODY_HTML}<aside>{COMMENT_HTML}</aside>
        <footer>Filed under: weather.</footer></article>
        <section id="comments">{f"<article>{COMMENT_HTML}</article>" * 9}</section></main>
        <form><label>Your mail, please.</label><textarea>Type here.</textarea></form>""",
    "named divisions": f"""<div class="cookie-banner">{COMMENT_HTML}</div><div id="page">
        <div class="topMenu">{MENU_HTML}</div><div class="post"><h1>Flood</h1><div class="entry">
        <p>{ONE}</p><div class="ad-slot">Buy now, pay later!</div><h2>The dam</h2><p>{SECOND_PARAGRAPH}</p></div>
        </div><div class="comment-list">{COMMENT_HTML * 20}</div></div>""",
    "meaningless names": f"""<div class="a"><div class="b">{MENU_HTML}</div><div class="c">{BODY_HTML}</div>
        <div class="d">{f'<div class="e"><div class="f">Ann</div>{COMMENT_HTML}</div>' * 9}</div>
        <div class="g">All rights reserved, 2024.</div></div>""",
    "no names": f"""<div><div>{MENU_HTML}</div><div>We use cookies, like everyone.</div>
        <div>{BODY_HTML}</div><div>{f"<div><div>Ann</div>{COMMENT_HTML}</div>" * 9}</div>
        <div><p>All rights reserved, 2024.</p></div></div>""",
    "table": f"""<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<td>Buy now, pay later!
        <tr><td>All rights reserved, 2024.</table>""",
    "flat": f"{MENU_HTML}{BODY_HTML}<div>All rights reserved, 2024.</div>",
    "line breaks": f"""<div id="x">{MENU_HTML}</div><div id="y"><h1>Flood</h1>{ONE}<br><br>
        <b>The dam</b><br> <br>{SECOND_PARAGRAPH}</div><div id="z">All rights reserved.</div>""",
    "bare divisions": f"""<div class="x">{MENU_HTML}</div><div class="y"><h1>Flood</h1><div>{ONE}</div>
        <h2>The dam</h2><div>{SECOND_PARAGRAPH}</div></div><div class="z">All rights reserved.</div>""",
    "sections": f"""<article><header><h1><a href="/">Flood</a></h1></header><section><p>{ONE}
        </section><section><h2>The dam</h2><p>{SECOND_PARAGRAPH}</section>{MENU_HTML}</article>""",
    "wrapped paragraphs": f"""<div class="x">{MENU_HTML}</div><div class="y"><h1>Flood</h1>
        <div class="w"><p>{ONE}</p></div><h2>The dam</h2><div class="w"><p>{SECOND_PARAGRAPH}</p></div></div>""",
    "misleading wrappers": f"""<div>All the news.</div><form><div class="with-sidebar">
        <div class="story">{BODY_HTML}</div><div class="sidebar">{COMMENT_HTML * 4}</div></div></form>""",
    "long sidebar": f"<main>{BODY_HTML}<aside>{COMMENT_HTML * 20}</aside></main>",
    "named parts": f"""<div><h1>Flood</h1><div class="part"><p>{ONE}</div><div class="x">Buy!</div>
        <div class="part"><h2>The dam</h2><p>{SECOND_PARAGRAPH}</div></div>""",
    "unnamed parts": f"""<article><div><h1>Flood</h1><p>{ONE}</div><div><h2>The dam</h2></div>
        <div><p>{SECOND_PARAGRAPH}</div></article>""",
    "hidden parts": f"""<title>Flood, again.</title><script>let end = "</p><p>Hi, all.";</script>
        <article>{BODY_HTML}<!-- <p>{ONE}</p> --><p hidden>Not shown.</p><style>p {{}}</style>
        <div style="display: none">{COMMENT_HTML}</div><svg/></article>""",
    "inline insets": f"""<article><h1>Flood<i aria-hidden="true">*</i></h1><p><span hidden/>{ONE}
        <span class="ad">Buy <span>now</span>, pay later!</span><h2>The dam<span hidden>Unclosed
        <p>{SECOND_PARAGRAPH}</p><ins class="adsbygoogle">Buy more.</ins></article>""",
    "media": f"""<article>{BODY_HTML}<video src="a.mp4">Your browser cannot play this.</video>
        <canvas>A chart, drawn live.</canvas><![CDATA[ 2 > 1 ]]></article>""",
    "anchored headings": f"""<article><h1>Flood</h1><ul><li><a href="#dam">The dam</a></ul><p>{ONE}
        <h2><a href="#dam">The dam</a></h2><p>{SECOND_PARAGRAPH}<h3><a href="/next">Read on</a></h3>""",
    "tagged article": f'{MENU_HTML}<article class="post tag-social">{BODY_HTML.replace("h1", "h2")}',
    "article with comments": BODY_HTML.replace(
        "</h1>", '</h1><article class="post has-comments">'
    ),
    "article named like furniture": f"""<article class="post comments-open">
        {BODY_HTML.replace("h1", "h2")}</article><div>All rights reserved, 2024.</div>""",
    "page in a form": f"""<div>All the news.</div><form>{MENU_HTML}<div>{BODY_HTML.replace("h1", "h2")}
        <button>Send, please.</button></div></form>""",
    "nothing but marked prose": f'{MENU_HTML}<div class="widget">{BODY_HTML.replace("h1", "h2")}</div>',
    **{
        f"section named {name}": "<article>"
        + BODY_HTML.replace("<h2>", f'<section id="{name}"><h2>')
        for name in ("discussion", "related-work")
    },
    "discussion by readers": f"""<article>{BODY_HTML}</article>
        <section id="discussion"><h2>Discussion</h2>{COMMENT_HTML * 9}</section>""",
}


@pytest.mark.parametrize("build", PAGES)
def test_extracts_only_article_text(build):
    assert (
        extract_main_text(f"<!DOCTYPE html><html><body>{PAGES[build]}") == ARTICLE_TEXT
    )


@pytest.mark.parametrize("naming", ["tags", "classes", "noise", "none"])
def test_random_layouts(naming):
    builder = PageBuilder(7)
    pages = [builder.page(naming) for _ in range(200)]
    assert (
        sum(extract_main_text(page) == "\n\n".join(blocks) for page, blocks in pages)
        >= 199
    )


def test_keeps_list_items_with_headings():
    page = f"<article>{BODY_HTML}<ol>{f'<li><h3>Step</h3><p>{ONE}</p></li>' * 3}</ol></article>"
    assert extract_main_text(page) == ARTICLE_TEXT + f"\n\nStep\n\n{ONE}" * 3


def test_keeps_all_dom_paths_with_tied_scores():
    page = "".join(
        f'<div class="{name}"><p>{ONE}<p>{SECOND_PARAGRAPH}</div>'
        for name in ("left", "right")
    )
    assert extract_main_text(page) == "\n\n".join([ONE, SECOND_PARAGRAPH] * 2)


def test_keeps_short_blocks_adjacent_to_content():
    page = f"""<nav>{MENU_HTML}</nav><div class="story"><p>{ONE}<ul><li>Sand<li>Bags</ul>
        <blockquote><p>Wet</p></blockquote><table><tr><td>3 m</table><p>See <a href="/">this</a>"""
    assert extract_main_text(page) == f"{ONE}\n\nSand\n\nBags\n\nWet\n\n3 m\n\nSee this"


def test_normalises_entities_whitespace_and_inline_markup():
    page = '<P title="a > b">Fish &amp;\n\t<b>ch</b>ips,&nbsp;&#8364;5 &lt;b&gt;<br>if 1 < 2.</i>'
    assert extract_main_text(page) == "Fish & chips, €5 <b> if 1 < 2."


def test_decodes_numeric_character_references_of_any_length():
    assert (
        extract_main_text(f"<p>&#{'0' * 5000}65; and &#{'9' * 5000};.")
        == "A and \ufffd."
    )


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_main_text(
            f"<nav>{MENU_HTML}</nav><article></article><div class='ad'>{ONE}</div>"
        )
        == ""
    )
    assert extract_main_text(f"<footer>{ONE}</footer>") == ""


@given(
    st.lists(
        st.sampled_from(
            [*'<>/="a. ', "<p>", "</p>", "<div", "<h1>", "<!--", "<script>"]
        )
    )
)
@settings(deadline=None, max_examples=300)
def test_normalises_whitespace_for_arbitrary_markup(fragments):
    text = extract_main_text("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def test_handles_edge_case_rows(spark):
    long_html = f"<p>{ONE}</p>" * 20_000
    nested_html = "<div>" * 20_000 + ONE
    rows = [
        (1, None),
        (2, ""),
        (3, long_html),
        (4, nested_html),
        (None, BODY_HTML),
        (None, BODY_HTML),
    ]
    pages = with_conflicting_columns(
        make_df(spark, "page_id bigint, html string", rows), "text"
    )
    assert collect_sorted(with_main_text(pages), "page_id", "text") == [
        (1, ""),
        (2, ""),
        (3, "\n\n".join([ONE] * 20_000)),
        (4, ONE),
        *[(None, ARTICLE_TEXT)] * 2,
    ]
    assert not with_main_text(pages.limit(0)).count()
