import pytest

from debtscope.llm.page_text import extract_text, main_text

PLAIN = """<html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul></nav><!-- ad --><div class="ad">Buy a very long
advert that has more words in it than the whole of the article below does.</div><article><h1>Title &amp; more</h1>
<p><b>First  para&shy;graph,<br>second line.<p>Ti.</p><p>Third <a href=x>with a link</a>.</p></article>
<footer>&copy; site &middot; words</footer>"""

NO_ARTICLE = """<body><div id=top><a href=1>One</a> <a href=2>Two</a> <a href=3>Three</a></div>
<div class=page><h2>Heading</h2><div><p>{0}</p><p>Short.</p><ul><li>item one of a list</ul><p>{0}</p></div></div>
<div class="site-sidebar"><p>{0}</p></div><div><a href=4>Four</a><br><a href=5>Five</a></div></body>""".format("Long sentence of text. " * 9)

COMMENTS = """<main class="has-sidebar"><article><header><h1>Story</h1></header><p>Body text &#233; here.</p>
<form><input><label>Mail</label></form><aside>More</aside><section id="comments"><p>I disagree with all of this, at length.</p></section>
<blockquote>Quote<div>inner</div>tail</blockquote></article><article class=comment>Nice</article></main>"""


@pytest.mark.parametrize(
    "html, text",
    [
        (PLAIN, "Title & more\n\nFirst para\xadgraph, second line.\n\nTi.\n\nThird with a link."),
        (NO_ARTICLE, "\n\n".join(["Heading", ("Long sentence of text. " * 9).strip(), "Short.", "item one of a list", ("Long sentence of text. " * 9).strip()])),
        (COMMENTS, "Story\n\nBody text é here.\n\nQuote\n\ninner\n\ntail"),
        (None, ""),
        ("", ""),
        ("<script>only code", ""),
        ("just text &lt;b&gt;", "just text <b>"),
        ("<article><p>cut off in the mid", "cut off in the mid"),
        ("</div></p><article>a</b></span>b</article>", "ab"),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


STORY = [f"Part {n} of the story has a sentence that goes on for quite a while, as such sentences do." for n in range(8)]
PARAGRAPHS = "".join(f"<p>{part}</p>" for part in STORY)
TEASER = "<article><p>Another story, told in one sentence that is as long as any of the others here.</p></article>"


@pytest.mark.parametrize(
    "html",
    [
        "<body><nav><a href=/>Home</a></nav>" + "".join(f"<article><p>{part}</p></article>" for part in STORY),
        f"<body><div>{TEASER}</div><div class=story>{PARAGRAPHS}</div>",
        f"<body><div>{TEASER}</div><main>{PARAGRAPHS}</main>",
        f"<body><form id=aspnetForm><nav><a href=/>Home</a></nav><div>{PARAGRAPHS}</div><footer>Imprint</footer></form>",
        f'<body><a href="#c">Skip</a><div class="content-sidebar-wrap"><main>{PARAGRAPHS}</main><aside>More</aside></div>',
        f'<form><div class="content-sidebar-wrap"><article>{PARAGRAPHS}</article></div></form>',
        f"<article>{PARAGRAPHS}</article><section id=comments>{'<p>I disagree with every single word of this.</p>' * 300}</section>",
    ],
)
def test_the_whole_story_whatever_is_around_it(html):
    assert main_text(html) == "\n\n".join(STORY)


def test_very_long_and_deep_pages():
    assert len(main_text("<article>" + "<p>word &amp; word</p>" * 20_000)) == 20_000 * 13 - 2
    assert main_text("<div>" * 5_000 + "deep") == "deep"


def test_pages_keep_their_columns(spark):
    df = spark.createDataFrame([(1, "u", PLAIN, "old"), (2, None, None, None)], "page_id long, url string, html string, text string")
    rows = extract_text(df).orderBy("page_id").collect()
    assert [(r.page_id, r.url, r.text[:5]) for r in rows] == [(1, "u", "Title"), (2, None, "")]
    assert extract_text(df.limit(0)).collect() == []
