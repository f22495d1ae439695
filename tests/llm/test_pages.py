"""Main text of made-up pages whose markup is misleading or broken."""

from __future__ import annotations

import pytest

from saleyard.llm import site_tree

STORY = "<p>The story begins.</p><p>It goes on.</p>"


@pytest.mark.parametrize("html, text", [
    (f'<div class="layout has-sidebar"><article>{STORY}</article><div class="sidebar">More</div></div>', "The story begins. It goes on."),
    (f'<div class="sidebar-layout"><article>{STORY}</article></div><footer>Us</footer>', "The story begins. It goes on."),
    (f'<body><form action="/x"><nav>Menu</nav><div>{STORY}</div></form></body>', "The story begins. It goes on."),
    (f'<body><p class="notice">Cookies!{STORY}</body>', "The story begins. It goes on."),
    ('<article><p>To the <a href="/hidden-lake">lake</a> we went.</p></article>', "To the lake we went."),
    ('<article><p title="a hidden gem">Kept.</p><p data-hidden="false">Also kept.</p><p hidden>Gone.</p></article>', "Kept. Also kept."),
    ('<article><h2 id="related-work">Related work</h2><p>Some.</p></article>', "Related work Some."),
    ('<div><p>Text.</p><span class="ad">Buy <span>this</span> now</span> and more.</div>', "Text. and more."),
    ('<div class="ad">Buy <span>this</span> now</div><p>Text.</p>', "Text."),
    (f'<article>{STORY}</article><section id="comments"><article class="comment"><p>First!</p></article></section>', "The story begins. It goes on."),
    (f'<main>{STORY}<aside><article>Another story</article></aside></main>', "The story begins. It goes on."),
    ('<article><p><b>Bold never ends.<p>Next <i>one</i>, <b>too</b>.</p><ul><li>a<li>b</ul></article>', "Bold never ends. Next one, too. a b"),
    ('<ul class="menu"><li>Home<li>News</ul><p>Text &lt;b&gt; &amp; more', "Text <b> & more"),
    ("<nav>Only a menu</nav>", ""),
    ("", ""), ("plain", "plain"), ("<p", "<p"),
])
def test_main_text(html, text):
    assert site_tree.main_text(html, set()) == text


def test_very_long_pages():
    assert site_tree.main_text("<div><p>word " * 50_000, set()) == " ".join(["word"] * 50_000)


def test_a_template_that_only_its_content_gives_away(spark):
    page = '<html><body><div class="a1">Welcome to our site, {}</div><div class="b2"><p>Story {}</p></div></body></html>'
    rows = [(i, "http://a.example/x", page.format("friend" if i % 9 else "stranger", i)) for i in range(40)]
    found = site_tree.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.text for r in found.collect()} == {f"Story {i}" for i in range(40)}
    assert site_tree.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
