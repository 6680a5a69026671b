"""Tests for main text extraction. Inline pages, adverts and reader comments are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import TextGenerator, collect_sorted, read_sample_rows
from tillhouse.llm.main_text import TextRegion, main_text, find_text_regions
from tillhouse.llm.queries import page_texts

FIRST, SECOND, NOISE = (TextGenerator(seed).text(40) for seed in range(3))
STORY_HTML = f"<p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nYes.\n{SECOND}"
LINKS_HTML = "<ul>" + '<li><a href="/x">Some other page</a>' * 12 + "</ul>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><aside><p>{NOISE}</aside>
        <article><header><h1>Title</h1><p>By someone</header>{STORY_HTML}
        <footer>{NOISE}</footer></article>
        <section id="comments"><article><p>{NOISE * 5}</article></section>""",
    "named boxes": f"""<div class="cookieNotice">{NOISE}</div><div class="page sidebar-left">
        <div class="post"><h1>Title</h1>{STORY_HTML}<form><p>{NOISE}<input></form></div>
        <div class="comment-list"><p>{NOISE * 5}</div></div>""",
    "nameless boxes": f"""<div>{NOISE}</div><div>{LINKS_HTML}</div>
        <div><h1>Title</h1>{STORY_HTML}{LINKS_HTML}</div>
        <div><h3>More</h3><p>{NOISE}</p></div><div>(c) Site</div>""",
    "interrupted": f"""<div><h1>Title</h1><p>{FIRST}<div class=ad><p>{NOISE}</div><p>Yes.
        <span hidden>{NOISE}</span>{LINKS_HTML}<script>if (a<b) "</p>"</script><p>{SECOND}</div>""",
    "sections": f"""<div><h1>Title</h1></div><div><section><p>{FIRST}</section>
        <section><p>Yes.<p>{SECOND}</section></div><div><p>Imprint</div>""",
    "table": f"""<table><tr><td>{LINKS_HTML}<td><h1>Title</h1>{FIRST}<br>Yes.<br/>{SECOND}
        <td><p>Offers</table>""",
    "flat": f"Welcome!{LINKS_HTML}<h1>Title</h1>{STORY_HTML}{LINKS_HTML}<p>(c) Site",
    "nameless advert": f"""<article><h1>Title</h1><p>{FIRST}<div><a href=x>Buy now</a></div>
        <p>Yes.<p>{SECOND}</article>""",
    "nameless comments": f"""<main><article><h1>Title</h1>{STORY_HTML}</article>
        <article><p>{NOISE * 20}</article></main>""",
    "two headers": f"""<div id=header><h1>Site</h1></div><div class=sidebar-layout>
        <div class=post-header><h1>Title</h1><p>Today</div><div>{STORY_HTML}</div>
        <div>{f"<div class=c7><p>Reader<p>{NOISE}</div>" * 4}</div></div>""",
    "one big form": f"<form><div id=nav>{NOISE}</div><main><h1>Title</h1>{STORY_HTML}</main></form>",
    "form without main": f"""<form><p>{NOISE}</p><div id=content><h2>Title</h2>{STORY_HTML}</div>
        <div class=comments><div class=content><p>{NOISE * 5}</div></div></form>""",
    "sidebar's frame": f"""<div class=layout-sidebar><article><h2>Title</h2>{STORY_HTML}</article>
        <div class=sidebar><div class=content><p>{NOISE * 5}</div></div></div>""",
    "headline above the frame": f"""<h1>Title</h1><div class=content-sidebar-wrap>
        <div class=content>{STORY_HTML}</div><div class=sidebar><p>{NOISE}</div></div>""",
    "sidebar with a headline": f"""<div class=sidebar><h1>About</h1><p>{NOISE}</div>
        <div class=post><h2>Title</h2>{STORY_HTML}</div>""",
    "state in a name": f"<article><h1>Title</h1><div class='a comments-open'>{STORY_HTML}</div>",
    "declared body": f"<h1>Title</h1><div class=paywall itemprop=articleBody>{STORY_HTML}</div>",
    "lesser headline": f"<article><header><h2>Title</h2><p>By someone</header>{STORY_HTML}</article>",
    "site's name": f"""<div><h1><a href="/">Site</a></h1><p>Motto</div><div>{LINKS_HTML}</div>
        <div><h2>Title</h2>{STORY_HTML}</div>""",
    "long discussion": f"""<div class=a1><h1>Title</h1>{STORY_HTML}</div>
        <div class=a2>{f"<div class=a3><b>Reader</b><p>{NOISE}</div>" * 30}</div>""",
    "comments by heading": f"""<article><h1>Title</h1>{STORY_HTML}
        <section><h2>Kommentare (2)</h2><div><h4>Reader</h4><p>{NOISE}</div></section></article>""",
    "flat comments": f"<div><h1>Title</h1>{STORY_HTML}<h3>2 comments</h3><p>{NOISE}<p>{NOISE}</div>",
    "joined names": f"""<div><h1>Title</h1><p>{FIRST}<div class=adbox><p>{NOISE}</div><p>Yes.
        <p>{SECOND}<div id=commentlist>{NOISE}</div></div>""",
    "labelled advert": f"<h1>Title</h1><p>{FIRST}<div>Advertisement</div><p>Yes.<p>{SECOND}",
    "teasers": f"""<div><h1>Title</h1>{STORY_HTML}</div>
        <div>{f"<article><h3><a href=x>Other</a></h3><p>{NOISE}</article>" * 3}</div>""",
    "lead and body": f"""<div><h1>Title</h1><div class=lead><p>{FIRST}</div>
        <div class=text><p>Yes.<p>{SECOND}</div><div class=a1><p>{NOISE}</div></div>""",
    "divided main": f"""<main><h1>Title</h1><div><p>{FIRST}</div><div><p>Yes.</div>
        <div><p>{SECOND}</div></main>""",
}
TAGS = re.findall("<[^>]*>", "".join(LAYOUTS.values()))


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("indent", ["", "\n\n   "])
def test_extracts_article_from_each_layout(layout, indent):
    page = f"<!DOCTYPE html><head><title>{NOISE}</title><style>p{{}}</style><body>{LAYOUTS[layout]}"
    assert main_text(page.replace("><", f">{indent}<")) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page, text",
    [
        ("<P title='a>b'> a<b>b</b>\n c<!-- <p>d -->", "ab c"),
        ("&lt;p&gt;&amp;amp; &#233;&#x1F600;", "<p>&amp; é😀"),
        ("1 < 2 and 3 > 2", "1 < 2 and 3 > 2"),
        ("</div></p>text<a href='", "text"),
        ("<p>a</p><script>never closed <p>b", "a"),
        ("<p>a<p><a href=x>source</a><p>b <a href=x>c</a>", "a\nsource\nb c"),
        (f"<nav>{LINKS_HTML}</nav><article></article><footer>{NOISE}</footer>", ""),
        (f"<p>{NOISE}</p><article><p>Hi.</p></article>", "Hi."),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        (
            "<h1>Comments</h1><p>a<h2>Related posts</h2><p>b<h2>On</h2><p>c",
            "Comments\na\nOn\nc",
        ),
        (f"<form><p>{NOISE}</form><div class=left-sidebar><p>{NOISE}</div>", ""),
    ],
)
def test_extracts_text_from_small_pages(page, text):
    assert main_text(page) == text


def test_text_regions_split_only_on_fully_blank_windows():
    lengths = [4, 0, 0, 0, 90, 0, 0, 3, 70, 0, 0, 0, 0, 9]
    assert find_text_regions(lengths, window=3) == [
        TextRegion(0, 1, 4),
        TextRegion(4, 9, 90),
        TextRegion(13, 14, 9),
    ]


def test_deep_and_unclosed_markup_takes_linear_time():
    assert (
        main_text("<div><b>" * 50_000 + "deep" + "</i>" * 50_000 + "<a " * 50_000)
        == "deep"
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([*TAGS, *"<>&#9 a\n'"])))
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample):
    rows = collect_sorted(page_texts(spark, sample), "page_id")
    for page, row in zip(read_sample_rows(sample, "pages"), rows, strict=True):
        article = re.search("<article>(.*)</article>", page.pop("html"), re.DOTALL)[1]
        blocks = re.split("<[^>]*>", article)
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        assert row == {**page, "text": text, "n_chars": len(text)}
