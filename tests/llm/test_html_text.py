"""Test main text extraction on synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import queries
from riskframe.llm.html_text import extract_main_text, main_text
from riskframe.sources.small import create_small_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import with_clashing_columns

FIRST_PARAGRAPH = (
    "The river rose through the night and by morning it had covered the lower meadow."
)
SECOND_PARAGRAPH = (
    "Nobody in the village could remember a wetter spring, and few wished to."
)
NAV_MENU_HTML = (
    '<ul><li><a href="/">Home</a><li><a href="/news">All the latest news</a></ul>'
)
UNRELATED_TEXT = "Some words that belong to something other than the article."


@pytest.mark.parametrize(
    "page",
    [
        f"""<head><title>{UNRELATED_TEXT}</title><style>p{{}}</style><script>var t="</p>{UNRELATED_TEXT}";</script></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav>{NAV_MENU_HTML}</nav><!-- {UNRELATED_TEXT} -->
        <main><article><header><h1>Flood</h1></header><p><b>{FIRST_PARAGRAPH}<div class="ad-slot">{UNRELATED_TEXT}</div><p>{SECOND_PARAGRAPH}
        <form>{UNRELATED_TEXT}</form><div><p>End.</div><article>{UNRELATED_TEXT}</article></article><div>{UNRELATED_TEXT * 9}</div></main>
        <aside>{UNRELATED_TEXT}</aside><footer>{UNRELATED_TEXT}</footer>""",
        f"""<div id="cookieNotice">{UNRELATED_TEXT * 9}</div><div class="post"><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>
        <p class="sponsored">{UNRELATED_TEXT}<p hidden>{UNRELATED_TEXT}<p>{SECOND_PARAGRAPH}</p><p>End.</p>{NAV_MENU_HTML}</div>
        <div id="comments"><p>{UNRELATED_TEXT * 9}</p></div>""",
        f"""<div class="a">{NAV_MENU_HTML}</div><div class="b">{UNRELATED_TEXT}</div><div class="c"><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>
        <div><img src="x"></div><p>{SECOND_PARAGRAPH}</p><div></div><p>End.</p></div>
        <div class="d"><div><p>{UNRELATED_TEXT * 3}</p></div><div><p>{UNRELATED_TEXT}</p></div></div>""",
        f"<table><tr><td>{NAV_MENU_HTML}<td class=text>Flood<br>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br>End.<td>{UNRELATED_TEXT}</table>",
        f"<div>{UNRELATED_TEXT}</div><div><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>End.</div><div><p>{UNRELATED_TEXT}<p>{UNRELATED_TEXT}</div>",
        f"<div><div>Flood</div><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div><div>End.</div></div><div>{UNRELATED_TEXT}</div>",
        f"<div>{UNRELATED_TEXT * 4}</div><main><div><h1>Flood</h1></div><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>End.</div></main>",
    ],
    ids=[
        "semantic",
        "named",
        "unnamed",
        "table",
        "bare",
        "paragraph_per_container",
        "title_apart",
    ],
)
def test_extracts_full_article_without_boilerplate(page):
    assert main_text(page) == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} End."


SPLIT_ARTICLE_TEMPLATES = {
    "short_closing_section": "<section>{}</section><section>{}</section>",
    "different_ids": '<section id="story">{}</section><section id="outlook">{}</section>',
    "different_classes": '<section class="story">{}</section><section class="outlook">{}</section>',
    "one_class": '<div class="part" id="story">{}</div><div class="part" id="outlook">{}</div>',
    "nested": '<section id="story"><div class="inner">{}</div></section><section id="outlook">{}</section>',
}
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
PARAMETRIZE_ENDINGS = pytest.mark.parametrize(
    "ending", ["End.", " ".join([SECOND_PARAGRAPH] * 3)], ids=["short", "long"]
)


@PARAMETRIZE_ENDINGS
@pytest.mark.parametrize(
    "around", ["{}", "<main>{}</main>", '<div class="post">{}</div>']
)
@pytest.mark.parametrize(
    "parts", SPLIT_ARTICLE_TEMPLATES.values(), ids=SPLIT_ARTICLE_TEMPLATES
)
def test_extracts_all_sections_regardless_of_length_or_id(parts, around, ending):
    article = around.format(parts.format(ARTICLE_HTML, f"<p>{ending}</p>"))
    assert (
        main_text(
            f"<body><div>{UNRELATED_TEXT}</div>{article}<div>{UNRELATED_TEXT}</div>"
        )
        == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} {ending}"
    )


@PARAMETRIZE_ENDINGS
@pytest.mark.parametrize("around", ["<main>{}</main>", "<div>{}</div>"])
@pytest.mark.parametrize(
    "part",
    [
        "<div>{}</div>",
        '<div id="more">{}</div>',
        '<div class="end"><div>{}</div></div>',
    ],
)
def test_extracts_sibling_containers_except_boilerplate(part, around, ending):
    inner_html = f'<div>{ARTICLE_HTML}</div><div class="ad">{UNRELATED_TEXT}</div>{part.format(ending)}<div>{NAV_MENU_HTML}</div><aside>{UNRELATED_TEXT}'
    page = f"<div>{UNRELATED_TEXT}</div>{around.format(inner_html)}<div>{UNRELATED_TEXT}</div>"
    assert main_text(page) == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} {ending}"


@pytest.mark.parametrize(
    "menu",
    [f"<nav>{NAV_MENU_HTML}</nav>", f"<div>{NAV_MENU_HTML}</div>"],
    ids=["nav", "links"],
)
def test_excludes_sidebars_inside_page_wrapper(menu):
    page = f'<div>{menu}<div id="left">{UNRELATED_TEXT}</div><div>{ARTICLE_HTML}</div><div>End.</div><div class="right">{UNRELATED_TEXT}'
    assert main_text(page) == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} End."


def test_top_level_container_with_subheading_continues_article():
    page = f"<div><h2>Site</h2>{UNRELATED_TEXT}</div><div>{ARTICLE_HTML}</div><div><h2>Later</h2><p>End.</div><div>{UNRELATED_TEXT}</div>"
    assert main_text(page) == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} Later End."


@pytest.mark.parametrize(
    "wrapper",
    [
        '<form id="page" method="post">{}</form>',
        '<form><div class="content-sidebar-wrap">{}',
        '<article class="post category-social tag-cookies">{}</article>',
        '<div class="menu-pusher"><main>{}</main></div>',
    ],
)
def test_extracts_article_inside_boilerplate_like_wrapper(wrapper):
    boilerplate = f'<nav>{NAV_MENU_HTML}</nav><form><p>{UNRELATED_TEXT}</form><div class="comments"><p>{UNRELATED_TEXT}<p>{UNRELATED_TEXT * 9}</div>'
    page = wrapper.format(
        f"{boilerplate}<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div>{boilerplate}"
    )
    assert (
        main_text(f"<div>{UNRELATED_TEXT}</div>{page}")
        == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


def test_notice_with_heading_is_not_treated_as_article_wrapper():
    notice = f"<h1>Privacy</h1><p>{UNRELATED_TEXT * 9}</p><p>{UNRELATED_TEXT}</p>"
    assert (
        main_text(
            f'<div class="consent">{notice}</div><article>{FIRST_PARAGRAPH}</article>'
        )
        == FIRST_PARAGRAPH
    )
    assert (
        main_text(
            f'<div hidden>{notice}</div><div class="masthead"><h1>Site</h1><p>{UNRELATED_TEXT}</div>'
        )
        == ""
    )


def test_entities_are_decoded_once_and_inline_tags_do_not_split_words():
    page = "<p> caf&eacute;\n\t&#x1F600; &amp;lt;b&gt; un<i>broken</i> <a href=/>link</a>&nbsp;text</p><p>a < b"
    assert main_text(page) == "café 😀 &lt;b> unbroken link text a < b"


def test_extracts_single_word_and_very_long_articles_in_full():
    assert (
        main_text(f"<div>{UNRELATED_TEXT}</div><article><h1>Yes.</h1></article>")
        == "Yes."
    )
    assert main_text("<div>" * 5_000 + f"<p><b>{FIRST_PARAGRAPH}" * 20_000) == " ".join(
        [FIRST_PARAGRAPH] * 20_000
    )


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <a <![ <!-- <br/> &# < > x <script> </b>".split()
        )
    )
)
@settings(deadline=None, database=None)
def test_malformed_html_does_not_raise(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_preserves_dirty_rows_and_handles_empty_input(spark):
    rows = [
        (1, "<p>Hello"),
        (1, "<p>Hello"),
        (None, None),
        (2, ""),
        (3, f"<nav>{NAV_MENU_HTML}</nav>"),
    ]
    pages_df = with_clashing_columns(
        create_small_df(spark, rows, "page_id long, html string"), "text"
    )
    assert_rows_equal(
        extract_main_text(pages_df),
        [(*row[:-1], "Hello" * (row.page_id == 1)) for row in pages_df.collect()],
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_texts_extracts_articles_from_stored_pages(spark, medium_data):
    def extract_article_text(page_html):
        article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pages = queries.table(spark, medium_data, "pages").collect()
    expected = [
        (
            page.page_id,
            page.url,
            extract_article_text(page.html),
            len(extract_article_text(page.html)),
        )
        for page in pages
    ]
    assert_rows_equal(queries.page_texts(spark, medium_data), expected)
