"""Tests for main-text extraction from HTML. All pages and their content are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staylake.llm import queries
from staylake.llm.html_text import extract_main_text, main_text
from tests.llm.made_up import WORDS, prose, with_conflicting_columns
from tests.made_up import table, collect_sorted_tuples

FIRST, SECOND, OTHER = (prose(random.Random(seed), 70) for seed in range(3))
KEYWORDS = " ".join(WORDS[:30])
LINKS = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul>"
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><h2>Next</h2><p>{SECOND}</p><p>The end.</p>"
ARTICLE = "\n".join(["Title", FIRST, "Yes.", "Next", SECOND, "The end."])
COMMENT = f"<div><div>Someone</div><p>{OTHER}</p><a href=/r>Reply</a></div>"

PAGES = {
    "semantic": f"""<header><h1>Site</h1>{LINKS}</header><main><article>{BODY}
        <footer>{OTHER}</footer></article><section id=comments><article>{OTHER}</article></section>
        </main><aside><p>{OTHER}</aside><form><label>{OTHER}</label></form>""",
    "named": f"""<div class="cookie-notice"><p>{OTHER}</p></div><div id=mainNav>{LINKS}</div>
        <div class="post has-sidebar">{BODY}<div class="ad">{OTHER}</div></div>
        <div class="comment-content">{OTHER}</div><div class=site_footer>{OTHER}</div>""",
    "anonymous": f"""<div>{LINKS}</div><div>Buy now</div><div>{BODY}</div>
        <div><div><p>{OTHER}</p></div></div><div>© Example</div>""",
    "no main title": f"""<div><p>{OTHER}</p></div>{LINKS}<div>{BODY.replace("h1", "h2")}</div>
        <div>{LINKS}<p>{OTHER}</p></div>""",
    "sections": f"""<div>{LINKS}<p>{OTHER}</div><div><div><h1>Title</h1></div>
        <div>{BODY[14:].replace("<h2>", "</div><a href=/b>Buy</a><div><h2>")}</div>
        <div>{COMMENT * 3}</div></div>""",
    "cells": f"""<table><tr><td>{LINKS}{OTHER}<td>{ARTICLE.replace("\n", "<br><br>")}
        <div><a href=/b>Buy</a></div><tr><td>{OTHER}</table>""",
    "unnamed comments": f"{LINKS}<div>{BODY}{COMMENT * 2}</div>",
    "headed comments": f"<article>{BODY}<h2>2 Comments</h2><h3>Someone</h3><p>{OTHER}</article>",
    "wrapped": f"<form><div class=sidebar-layout>{LINKS}<main>{BODY}</main></div></form>",
    "title in a header": f"<article><header><h1>Title</h1></header>{BODY[14:]}</article>",
    "title above": f"<main><h1>Title</h1><article>{BODY[14:]}</article></main>",
    "teasers": f"<article><p>Read this.</p></article><div class=content>{BODY}</div>",
    "link box": f"<article>{BODY}<div><h3>See also</h3>{LINKS}</div></article>",
    "hidden": f"""<title>{OTHER}</title><script>a="</p>{OTHER}"</script><style>p{{}}</style>
        <article>{BODY}<!-- {OTHER} --><p hidden>{OTHER}<p style="display: none">{OTHER}</p>
        <noscript>{OTHER}</noscript><button>Share</button></article>""",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(layout):
    assert main_text(PAGES[layout]) == ARTICLE


def test_short_blocks_inherit_classification_from_neighbours():
    blocks = [
        "Log in",
        LINKS,
        "Adverts",
        LINKS,
        FIRST,
        "Between.",
        SECOND,
        "Tags",
        KEYWORDS,
    ]
    page = "".join(f"<div>{block}</div>" for block in blocks)
    assert main_text(page) == f"{FIRST}\nBetween.\n{SECOND}"


def test_heading_inherits_classification_from_following_block():
    assert (
        main_text(f"{LINKS}<h2>Head</h2><p>{FIRST}<h2>Links</h2>{LINKS}")
        == f"Head\n{FIRST}"
    )


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<article><p> a&amp;b&nbsp;&#8364;\n\t<b>bo</b>ld<br>on<br> <br>next <a>link</a> here"
    assert main_text(page) == "a&b € bold on\nnext link here"


def test_malformed_markup_is_not_extracted_as_text():
    page = f"<article><![x[ y]><p title='a>b'>1 < 2 &#{'9' * 5000};<svg/> ok<a href="
    assert main_text(page) == "1 < 2 \ufffd ok"
    assert (
        main_text(FIRST + "<a " * 200_000)
        == main_text(FIRST + "<!--" * 200_000)
        == FIRST
    )


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div>" * 50_000 + FIRST) == FIRST
    assert main_text(f"<p>{FIRST}<p>So." * 5000 + f"<p>{SECOND}").count("\n") == 10_000


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            re.findall("<[^>]*>|[^<]+", "".join(PAGES.values())) + ["<", "&"]
        )
    )
)
def test_arbitrary_markup_yields_normalized_non_empty_lines(parts):
    text = main_text("".join(parts))
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


def test_handles_edge_case_rows_and_empty_table(spark):
    rows = [(1, None), (2, ""), (3, LINKS), (None, "<![x[ <a"), (4, BODY), (4, BODY)]
    pages = with_conflicting_columns(table(spark, "page_id long, html string", rows))
    pages = pages.withColumn("text", pages.html)

    expected = [(None, ""), (1, ""), (2, ""), (3, ""), *[(4, main_text(BODY))] * 2]
    assert (
        collect_sorted_tuples(extract_main_text(pages), "page_id", "text") == expected
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_extracts_articles_from_sample_pages(spark, sample_dir, sample_rows):
    def parse_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", " ", block) for block in re.split("<p>", inner_html)
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    expected = [
        (row["page_id"], row["url"], parse_article(row["html"]))
        for row in sample_rows("pages")
    ]
    assert collect_sorted_tuples(queries.page_texts(spark, sample_dir)) == [
        (*row, len(row[2])) for row in expected
    ]
