"""Main text of pages: the best region against all regions, and made-up page layouts."""

import random
import time

from marketlens.llm import html_text
from marketlens.llm.html_text import Token, Weights

PLAIN = Weights(1.0, {}, -0.4)


def test_region_is_the_best_of_all():
    rng = random.Random(1)
    weights = Weights(1.0, {"p": -0.5, "div": -2.0}, -1.0)
    for _ in range(300):
        found = [rng.choice([Token("p", "", False, False), Token("div", "", False, False), Token("", "a b", False, False), Token("", "a", True, False)]) for _ in range(rng.randrange(12))]

        def score(a, b):
            return sum(weights.tags[t.tag] if t.tag else len(t.text.split()) for t in found[a:b] if not t.excluded)

        start, end = html_text.best_region(found, weights)
        best = max([score(a, b) for a in range(len(found)) for b in range(a + 1, len(found) + 1)] + [0])
        assert score(start, end) == best


def test_article_between_other_parts():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site name</header>
    <nav><ul><li><a href=x>One</a><li><a>Two</a></ul></nav><!-- <p>no</p> --><script>var t="</p>";</script>
    <div class="ad banner">Buy one get one free today only</div><article><h1>A  title</h1><p><b>Bold&nbsp;&amp; &lt;b&gt;
    text<br>here<p>Second <i>par</i>a.</p><div class='ad'>More adverts here</div><p>Last</p></article>
    <section id="comments"><p>I read this and liked it very much, thanks for the long article</p></section>
    <form><p>Your name and address please</p></form><footer>&copy; me</footer></body></html>"""
    assert html_text.main_text(page, PLAIN) == "A title\nBold & <b> text here\nSecond para.\nLast"


def test_page_without_article_element():
    page = "<body><ul><li><a>Home</a></li><li><a>News</a></li></ul><div><h2>The heading of it</h2><p>Some words that matter here.</p><p>And more of these words.</p></div><ul><li><a>Next</a></li></ul>"
    assert html_text.main_text(page, PLAIN) == "The heading of it\nSome words that matter here.\nAnd more of these words."


def test_names_do_not_exclude_the_article():
    story = "<header class='entry-header'><h1>The title</h1></header><p>Some words that matter here.</p><div class=share>Tell all your friends</div>"
    comments = "<section id=comments><article class=comment><p>A single comment of more words than the story itself has in all of its lines</p></article></section>"
    for page in (
        f"<div class='layout no-sidebar'><article>{story}</article></div>",
        f"<main class='has-sidebar'>{story}</main>{comments}",
        f"<div class='page-with-sidebar'><div class='widget'><article>{story}</article></div></div><p>Site name</p>",
        f"<div class='sidebar left'><main><div class='widget'><article class='promo'>{story}</article></div></main></div>",
        f"<article>{story}</article>{comments}",
    ):
        assert html_text.main_text(page, PLAIN) == "The title\nSome words that matter here.", page


def test_articles_in_excluded_parts_are_not_the_label():
    text = "<div><h2>The heading of it</h2><p>Some words that matter here.</p></div>"
    for other in ("<aside><article><p>One more story</p></article><article><p>Another story</p></article></aside>", "<div id=comments><article class=comment><p>I liked it</p></article></div>"):
        assert html_text.main_text(f"<body>{text}{other}</body>", PLAIN) == "The heading of it\nSome words that matter here."


def test_weights_and_odd_rows(spark):
    page = "<nav><a>x</a></nav><article><p>many words are in here</p></article><footer>y</footer>"
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p"), (5, "only text"), (5, "only text"), (6, "<div></div>")], "page_id long, html string")
    weights = html_text.train_weights(pages)
    assert weights.word > 0 and all(w < 0 for w in weights.tags.values())
    texts = [r.text for r in pages.select(html_text.extract_text("html", weights).alias("text")).collect()]
    assert texts == ["many words are in here", "", "", "<p", "only text", "only text", ""]
    assert html_text.train_weights(pages.limit(0)) == PLAIN


def test_short_blocks_are_kept():
    story = (
        "<h1>Title</h1><figure><img src=x><figcaption>Photo</figcaption></figure><p>Text words here in the page, and some more of them to read</p>"
        "<ul><li>One</li><li>Two</li></ul><table><tr><td>1</td><td>2</td></tr></table><p>End</p>"
    )
    expected = "Title\nPhoto\nText words here in the page, and some more of them to read\nOne\nTwo\n1\n2\nEnd"
    weights = Weights(0.5, {}, -2.0)
    for tag in ("article", "main", "div"):
        page = f"<body><ul><li><a>Home</a></li><li><a>News</a></li></ul><{tag}>{story}</{tag}><p>Next</p></body>"
        assert html_text.main_text(page, weights) == expected, tag


def test_stray_quotes_stay_inside_tags():
    assert html_text.main_text("<article><p title=\"5\" disc\">One</p><p title='a>b' it's>Two</p></article>", PLAIN) == "One\nTwo"


def test_long_pages_take_linear_time():
    for part in ("<a ", "<a x='", '<p title="', "<!-- ", "<script "):
        start = time.process_time()
        html_text.main_text("<p>text</p>" + part * (1_000_000 // len(part)), PLAIN)
        assert time.process_time() - start < 5, part
