"""Tests for article extraction from synthetic HTML pages with various layouts."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.building import prose, table
from tillroll.llm.extraction import extract_articles, extract_main_text

_rng = random.Random(6)
PARAGRAPHS = [", ".join(prose(_rng, 9) for _ in range(5)) + "." for _ in range(4)]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(9)) + "</ul>"
)


def test_finds_article_by_text_ratios_without_semantic_markup():
    page = f"""<div class=a1>{MENU}</div><div class=b><div>Buy now, save more!</div></div>
        <div class=c><div class=d><h2>Title</h2>{BODY}<ul><li>one<li>two</ul>{MENU}
        <table><tr><td>cell<td>9</table></div>
        <div class=e><p>Nice post.<p>Thanks, me too.</div></div>
        <div class=f>All rights reserved.</div>"""
    assert extract_main_text(page).split("\n\n") == [
        "Title",
        *PARAGRAPHS,
        "one",
        "two",
        "cell",
        "9",
    ]


def test_punctuation_distinguishes_prose_from_longer_keyword_list():
    page = f"<div class=a><p>{prose(_rng, 300)}</div><div class=b>{BODY}</div>"
    assert extract_main_text(page).split("\n\n") == PARAGRAPHS


def test_removes_marked_boilerplate_even_if_longer_than_article():
    page = f"""<title>Site</title><header><h1>Site</h1></header><div id=cookieNotice>{BODY}</div>
        <article><h1><a href=/>Short</a></h1><p>Yes.<span class=ad>Buy!</span><aside>{BODY}</aside>
        <form><label>Mail</label><textarea>hello</textarea></form><p hidden>secret</p>
        <section class=reader-comments><article>{BODY}</article></section></article>
        <div role=contentinfo>{BODY}</div><script>var t = "<p>code</p>";</script>"""
    assert extract_main_text(page) == "Short\n\nYes."


def test_keeps_title_and_removes_byline_in_article_header():
    page = f"<article><header><h1>Title</h1><p>By someone</p></header>{BODY}</article>"
    assert extract_main_text(page).split("\n\n") == ["Title", *PARAGRAPHS]


def test_keeps_title_when_paragraphs_are_nested_deeper():
    page = f"<article><h1>Title</h1><div><section>{BODY}</section></div></article><p>Imprint"
    assert extract_main_text(page).split("\n\n") == ["Title", *PARAGRAPHS]


@pytest.mark.parametrize(
    "opening",
    ["<form><main>", "<div class=sidebar-left><main>", "<div class=has-comments>"],
)
def test_wrapper_is_not_boilerplate_regardless_of_name(opening):
    assert extract_main_text(opening + BODY).split("\n\n") == PARAGRAPHS


@pytest.mark.parametrize(
    "opening", ["<form id=page>", "<div class=layout-sidebar-left>"]
)
def test_detects_layout_wrapper_without_main_element(opening):
    page = f"""{opening}<nav>{MENU}</nav><div><h1>Title</h1>{BODY}</div>
        <div class=sidebar>{BODY}</div><div id=comments>{BODY * 3}</div>"""
    assert extract_main_text(page).split("\n\n") == ["Title", *PARAGRAPHS]


def test_only_forms_count_as_layout_wrappers_without_h1():
    assert (
        extract_main_text(f"<form><div>{BODY}</div></form>").split("\n\n") == PARAGRAPHS
    )
    assert extract_main_text(f"<div class=cookie-notice>{BODY}</div>") == ""


def test_boilerplate_with_own_h1_is_not_a_layout_wrapper():
    comments = f"<div id=comments><h1>Comments</h1>{BODY}</div>"
    assert (
        extract_main_text(f"<div><h1>Short</h1><p>Yes.</div>{comments}")
        == "Short\n\nYes."
    )
    assert (
        extract_main_text("<div class=masthead><h1>Site</h1><p>News, daily.</div>")
        == ""
    )
    assert extract_main_text("<form><label>Your name, please:</label></form>") == ""


TITLE = "<h1>Title</h1>"
COMMENT = f"<p>{prose(_rng, 30)}, {prose(_rng, 30)}. Well said, really!</p>"
COMMENT_THREAD = f"<div class=x><span><a href=/u>someone</a></span>{COMMENT}</div>" * 40
LINKS = "<a href=/>Home</a> | <a href=/about>About us</a>"
LAYOUTS = {
    "comments as nested articles": f"<article>{TITLE}{BODY}<article>{COMMENT}</article></article>",
    "announced comments": f"<article>{TITLE}{BODY}<h2>2 Responses</h2><ol><li>{COMMENT * 2}",
    "a long thread without names": f"<div>{TITLE}{BODY}</div><div>{COMMENT_THREAD}</div>",
    "teasers": f"<article>{TITLE}{BODY}</article><article><h3>Next</h3>{COMMENT}</article>",
    "a named header": f"<div class=post-header>{TITLE}<p>By me.</div><div>{BODY}</div>",
    "a header before paragraphs": f"<header>Site</header><div><header>{TITLE}</header>{BODY}",
    "a lesser title": f"<article><header><h2>Title</h2><p>Monday</p></header>{BODY}</article>",
    "a detached title": f"<div>{TITLE}<div>By me</div></div><div class=b>{BODY}</div>",
    "a table": f"<table><tr><td>{LINKS}<td>{TITLE}{BODY}<td>See also<tr><td>Imprint</table>",
    "one path for all": f"<div><p>{LINKS}</div><div>{TITLE}{BODY}</div><div><p>Imprint.</div>",
    "behind a dialog": f"<div aria-hidden=true><main>{TITLE}{BODY}</div><dialog>Agree?</dialog>",
    "one wrapper for all": f"<div><p>{LINKS}</p>{TITLE}{BODY}<p>Copyright 2020</div>",
    "hidden parts": f"<article>{TITLE}{BODY}<div aria-hidden=true>Close.</div></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_same_article_from_every_layout(layout):
    assert extract_main_text(LAYOUTS[layout]).split("\n\n") == ["Title", *PARAGRAPHS]


def test_trims_leading_menus_and_trailing_notices_on_content_tag_path():
    page = f"<p>{LINKS}</p>{BODY}<p>&copy; Example Ltd.</p>"
    assert extract_main_text(page).split("\n\n") == PARAGRAPHS


def test_keeps_lead_paragraph_between_title_and_body():
    page = f"<div>{TITLE}<div class=a><p>In short.</div><div class=b>{BODY}</div></div>"
    assert extract_main_text(page).split("\n\n") == ["Title", "In short.", *PARAGRAPHS]


def test_keeps_article_sections_that_resemble_comments():
    comments_heading_page = f"<article>{TITLE}<h2>Comments</h2>{BODY}</article>"
    assert extract_main_text(comments_heading_page).split("\n\n") == [
        "Title",
        "Comments",
        *PARAGRAPHS,
    ]
    nested_page = f"<article>{TITLE}<article>{BODY}</article></article>"
    assert extract_main_text(nested_page).split("\n\n") == ["Title", *PARAGRAPHS]
    multipart_page = f"<article>{TITLE}<p>In short.</article><article>{BODY}</article>"
    assert extract_main_text(multipart_page).split("\n\n") == [
        "Title",
        "In short.",
        *PARAGRAPHS,
    ]
    product_list = "".join(
        f"<div><a href=/shop>Pick</a><p>{text}</div>" for text in PARAGRAPHS
    )
    assert set(PARAGRAPHS) < set(
        extract_main_text(f"<div>{TITLE}{product_list}</div>").split("\n\n")
    )


def test_unmatched_closing_p_tag_splits_paragraphs():
    assert extract_main_text("<div>One.</p>Two.</div>") == "One.\n\nTwo."


def test_decodes_entities_once_and_merges_inline_elements():
    page = "<article><p> a&amp;lt;b&nbsp;&eacute;&#x1F600;\n\t<b>c<i>d</b>e<br>f<!--g--><p>h</div>"
    assert extract_main_text(page) == "a&lt;b é😀 cde f\n\nh"


def test_parses_deeply_nested_and_long_pages_without_truncation():
    assert extract_main_text("<div>" * 20_000 + "deep.") == "deep."
    assert extract_main_text("<article>" + "<p><b>word." * 20_000) == "\n\n".join(
        ["word."] * 20_000
    )


# Deliberately malformed synthetic markup for fuzzing.
FRAGMENTS = """< > </ <p> </p> <li> <td> <![ <! <a <svg/> <main> &# 9 x ] ' = <h1> </h1> <h2> <div>
    <header> <article> </article> <a/href=x> Comments ©""".split()


@given(st.lists(st.sampled_from(FRAGMENTS)))
@settings(deadline=None, database=None)
def test_malformed_markup_does_not_raise(fragments):
    text = extract_main_text("".join(fragments) + "&#" + "9" * 5000)
    assert text == text.strip()


def test_page_without_article_returns_empty_text(spark):
    boilerplate = f"<nav>{MENU}</nav><article></article><footer>Bye.</footer>"
    html_pages = [None, "", boilerplate, MENU, "Bare."]
    pages_df = table(
        spark,
        [(page_id, None, html) for page_id, html in enumerate(html_pages)],
        "pages",
    )
    assert [row.text for row in sorted(extract_articles(pages_df).collect())] == [
        ""
    ] * 4 + ["Bare."]
