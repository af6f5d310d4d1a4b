import re
from html import unescape
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardmill.llm import queries
from cardmill.llm.html_pages import Page
from cardmill.llm.html_text import extract_main_text
from cardmill.operators import joins
from tests.llm.corpus import random_text, stored, table
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"
ONE = random_text(1, 30)
TWO = random_text(2, 30)
LONG = random_text(3, 400)
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("home", "news", "about")
)


def extract_main_lines(html):
    page = Page(html)
    return page.text_of(page.best_container()).split("\n")


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a &amp;lt; b&nbsp;&#x41;\n\t<b>c</b>d <i> e </i>", ["a &lt; b A cd e"]),
        (
            "<article><p><b>one<br><p>two</b></div><ul><li>3 < 4<li>five</article>x",
            ["one", "two", "3 < 4", "five"],
        ),
        (
            '<P title="a>b">one<script>"</p><p>no"</script><!-- <p>no --> two<style>p{}',
            ["one two"],
        ),
        (
            f"<nav>{LONG}</nav><div><p>{ONE}<aside>no</aside><p>{TWO}</div><footer>{LONG}</footer>",
            [ONE, TWO],
        ),
        (
            f"<div><p>{ONE}<div class='inline-ad'>no</div><form><p>no</form><ul>{MENU}</ul><p>{TWO}</div>",
            [ONE, TWO],
        ),
        (
            f"<div><p>{ONE}</div><section id=comments><article><p>{LONG}</article></section>",
            [ONE],
        ),
        (
            f"<article><header><h1>Title</h1>no</header><div><p>{ONE}</div><p hidden>no</article>",
            ["Title", ONE],
        ),
        (
            f"<div><h1>Title</h1><div><p>{ONE}<p>{TWO}</div></div><div>{random_text(4, 20)}</div>",
            ["Title", ONE, TWO],
        ),
        (
            f"<form><div class='page has-sidebar'><h1>Title</h1><p>{ONE}<button>no</button></div></form>",
            ["Title", ONE],
        ),
        (
            f"<main><section><p>{LONG}</section><section><h2>End</h2><p>{ONE}</section></main>",
            [LONG, "End", ONE],
        ),
        (
            f"<div><p>{ONE}<table><tr><td>a<td>b<tr><td>c</table><p><a href=x>link</a></div>",
            [ONE, *"abc", "link"],
        ),
        (
            f"<div class=post><p>{ONE}</p><div class=quote><p>{LONG}</div><p>{TWO}</div>",
            [ONE, LONG, TWO],
        ),
        (
            f"<table><tr><td><ul>{MENU}</ul><td><p>{ONE}<p>{TWO}<td>{random_text(5, 9)}</table>",
            [ONE, TWO],
        ),
        (
            f"<div><section><p>{LONG}</section><section><p>{ONE}</section></div>",
            [LONG, ONE],
        ),
        (
            f"<div class=commentary><p>{ONE}<div id=cookiebar>no</div></div><div class=side><p>{LONG}</div>",
            [ONE],
        ),
        (f"a&#{'9' * 5000};b&#xD800;", ["a\ufffdb\ufffd"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(17),
)
def test_extracts_main_text_from_single_page(html, blocks):
    assert extract_main_lines(html) == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <h1> <nav> </nav> <td> <tr> <button> <!-- < x &".split()
        )
    )
)
def test_parses_arbitrary_malformed_html(fragments):
    assert all(
        block == block.strip() for block in extract_main_lines(" ".join(fragments))
    )


def test_host_consensus_overrides_outlier_page_per_template(spark):
    def make_page(page_id, main_text, sidebar_text):
        return f"<div class='a item-{page_id}'><p>{main_text}</div><div class=b><p>{sidebar_text}</div>"

    rows = [
        (n, f"https://one.example/{n}", make_page(n, ONE, "brief")) for n in range(3)
    ]
    rows += [
        (
            n,
            f"https://one.example/{n}",
            f"<section><div class=b><p>{TWO}</div></section>",
        )
        for n in (3, 4)
    ]
    rows += [
        (5, "HTTP://me@ONE.example:80/", make_page(5, "short", ONE)),
        (6, "//two.example", make_page(6, "short", ONE)),
    ]
    actual = extract_main_text(table(spark, PAGES_SCHEMA, rows)).select(
        "page_id", "text", "by_consensus"
    )
    assert_same_rows(
        actual,
        list(
            zip(range(7), [ONE, ONE, ONE, TWO, TWO, "short", ONE], [True] * 6 + [False])
        ),
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_consensus_covers_every_template_of_large_host(
    spark, monkeypatch, broadcast_bytes
):
    def make_page(theme, main_text, sidebar_text, sidebar_theme="b"):
        return f"<div class=theme-{theme}><p>{main_text}</div><div class=theme-{sidebar_theme}><p>{sidebar_text}</div>"

    themes = list(map("".join, product("ghijklmnop", repeat=2)))
    cases = [
        ("many", make_page(theme, ONE, "brief"), ONE, True)
        for theme in [*themes, *themes, "pp", "pp"]
    ]
    cases += [
        ("many", make_page(theme, "short", ONE), "short", True) for theme in themes
    ]
    cases += [
        ("many", make_page("gg", ONE, "more votes", "pp"), "more votes", True),
        ("many", None, "", False),
    ]
    cases += [("few", make_page("gg", ONE, "brief"), ONE, True)] * 2 + [
        ("few", make_page("pp", "short", ONE), ONE, False)
    ]
    rows = [
        (index % 2 or None, f"https://{host}.example", html)
        for index, (host, html, *_) in enumerate(cases)
    ]
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    actual = extract_main_text(table(spark, PAGES_SCHEMA, [*rows, (2, None, "<p>a")]))
    assert_same_rows(
        actual,
        [
            *((*row[:2], *case[2:]) for row, case in zip(rows, cases)),
            (2, None, "a", False),
        ],
    )


def test_handles_edge_case_rows_long_pages_and_empty_input(spark):
    rows = [
        (1, None, "<p>a"),
        (2, "no url", None),
        (3, "http://a.example", ""),
        (None, "http://b.example", "<p>b"),
    ]
    rows += [rows[-1], (4, "http://a.example", f"<p>{ONE}" * 20_000)]
    expected = ["a", "", "", "b", "b", "\n".join([ONE] * 20_000)]
    actual = extract_main_text(table(spark, PAGES_SCHEMA, rows)).drop("by_consensus")
    assert_same_rows(actual, [(*row[:2], text) for row, text in zip(rows, expected)])
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).collect() == []


def test_query_extracts_articles_from_sample_pages(spark, sample_dir):
    def build_expected_row(page):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"(?s)<article>(.*)</article>", page["html"])[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )
        return page["page_id"], page["url"], text, len(text)

    actual = queries.html_extraction(spark, sample_dir).drop("by_consensus")
    assert_same_rows(actual, list(map(build_expected_row, stored(sample_dir, "pages"))))
