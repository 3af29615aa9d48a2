"""Test main text extraction on synthetic pages, with and without semantic markup."""

import pytest

from swellframe.llm.html_text import extract_main_text, main_text
from tests.llm.corpus import create_df, generate_text, same, collect_sorted_tuples

FIRST = generate_text(1, 40)
SECOND = generate_text(2, 30)
OTHER = generate_text(3, 25)
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{n}">Section number {n} of the site</a>' for n in range(12)
)


def test_removes_boilerplate_and_keeps_full_article():
    html = f"""<!DOCTYPE html><html><head><title>Title</title><style>p {{}}</style>
    <script>var end = "</p>";</script></head><body class="sidebar-left"><header>{OTHER}</header>
    <nav><ul>{NAV_LINKS_HTML}</ul></nav><div class="cookie-notice">{OTHER}</div><!-- {OTHER} -->
    <article><header><h1>Hi</h1></header><p><b>{FIRST}<br><p>Of.</p><div class="ad">{OTHER}</div>
    <p>{SECOND} <a href="/x?a>b">li</a>nk</p><form>{OTHER}</form><p hidden>{OTHER}<p>End</article>
    <div>{OTHER}</div><section id="comments"><article>{OTHER * 9}</article></section>
    <aside>{OTHER}</aside><footer>{OTHER}"""
    assert main_text(html) == f"Hi\n{FIRST}\nOf.\n{SECOND} link\nEnd"


def test_finds_main_text_by_text_distribution_without_semantic_markup():
    html = f"""<div><div>Site name</div></div><div><ul>{NAV_LINKS_HTML}</ul></div>
    <div><div><h2>Short</h2><p>{FIRST}</p><p>Yes.</p></div><div></div>
    <div><p>{SECOND}</p></div></div>
    <div><div>Buy things today</div></div><div><div>All rights reserved</div></div>"""
    assert main_text(html) == f"Short\n{FIRST}\nYes.\n{SECOND}"


@pytest.mark.parametrize(
    "layout",
    [
        "<form>{menu}<article>{story}</article>{rest}</form>",
        "<form>{menu}<div>{story}</div>{rest}</form>",
        '{menu}<div class="content-sidebar-wrap"><article>{story}</article>{rest}</div>',
        '{menu}<article class="post comments-open">{story}{rest}</article>',
        '<form><div id="nav-push">\n{menu}<article class="share">{story}</article>{rest}',
        '{menu}<div class="hasSidebar xAdQz">{story}</div>{rest}',
    ],
)
def test_keeps_article_inside_boilerplate_like_wrapper(layout):
    boilerplate_html = f"""<div class="commentList"><article><h1>Re</h1>{OTHER * 9}</article></div>
    <div class="sidebar">{OTHER}</div><footer>{OTHER}</footer>"""
    article_html = f"<h1>Hi</h1><p>{FIRST}</p><p class=ad>{OTHER}</p>"
    html = layout.format(
        menu=f"<nav>{NAV_LINKS_HTML}</nav>", story=article_html, rest=boilerplate_html
    )
    assert main_text(html) == f"Hi\n{FIRST}"


@pytest.mark.parametrize(
    "other",
    [
        f'<div class="related"><article><h1>Next</h1>{OTHER}</article></div>',
        f"<aside><article><h1>Next</h1>{OTHER * 9}</article></aside>",
        f"<form><h1>Sign in</h1>{OTHER * 9}</form>",
        f"<main hidden>{OTHER * 9}</main>",
        f"<template><main><article><h1>Next</h1>{OTHER * 9}</article></main></template>",
    ],
    ids=range(5),
)
def test_teasers_and_hidden_articles_do_not_replace_main_text_in_plain_div(other):
    assert main_text(f"{other}<div><p>{FIRST}</p></div>") == FIRST


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a &amp;\n\t b&#233;&nbsp;&lt;p&gt; &am </p>", "a & bé <p> &am"),
        (
            f"<div class=ad>{OTHER}</div><article><p>A</article><footer>{OTHER}</footer>",
            "A",
        ),
        ("bare text, 1 < 2 &amp", "bare text, 1 < 2 &"),
        ('<p>cut off <a href="/x', "cut off"),
        ("<p>a</p><script>never closed", "a"),
        ("</div></p><![odd]><p>a<![endif]></p>", "a"),
        (f"<nav>{NAV_LINKS_HTML}</nav>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<p title='&#{'1' * 5_000}'>&#{'0' * 5_000}65; &#{'9' * 5_000};", "A \ufffd"),
    ],
    ids=range(9),
)
def test_handles_edge_case_markup(html, text):
    assert main_text(html) == text


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (None, "<p>a"),
        (3, f"<p>{FIRST}" * 10_000),
    ]
    pages_df = create_df(
        spark, [(*row, "old") for row in rows], "page_id long, html string, text string"
    )
    same(
        collect_sorted_tuples(extract_main_text(pages_df), "page_id", "text"),
        [(1, ""), (2, ""), (None, "a"), (None, "a"), (3, "\n".join([FIRST] * 10_000))],
    )
