import itertools
import random

from pyspark.sql import functions as F

from kestrel.llm.html_text import main_text, main_text_column, source_side

PAGE = """<html><body class="x"><header><a href=/>Site</a></header><form action=x><div id="main-content"><article>
<header><h2>Title</h2></header><p>One &amp; two<br>three&nbsp;four</p><div class="ad-slot">Buy</div><p>Short.</p><ul><li>a<li>b</ul>
<aside>See also</aside><script>var t = "</p>";</script><section class="comments"><article class=comment><p>A long comment by a reader.</p>
</article></section></article></div></form><div class="cookie-notice">We use cookies on this site for many things</div><footer>&copy; x</footer>"""


def test_article_without_what_surrounds_it():
    assert main_text(PAGE) == "Title\nOne & two three four\nShort.\na\nb"


def test_names_around_an_article_do_not_hide_it():
    text = "A long paragraph of the article with many words in it. " * 5
    article = f"<article class='post category-social'><h1>Title</h1><p>{text}</p><div class='share-buttons'>Share this</div></article>"
    comments = "<div id=comments><article class=comment-body><p>A comment by a reader, with some words.</p></article></div>"
    wanted = f"Title\n{text.strip()}"
    for page in (article, f"<main>{article}</main>", f'<div class="page social-share">{article}</div>',
                 f'<main><h2 class=ad>Buy</h2><div class="no-comments"><div id="cookie-page">{article}</div></div></main>'):
        assert main_text(page) == wanted
    assert main_text(article + comments) == wanted
    assert main_text(f'<div class="page social-share">{article}{comments}</div>') == wanted
    assert main_text(f"<div class=text><p>{text}</p></div>{comments}") == text.strip()


def test_boilerplate_is_left_out_inside_and_outside_the_article():
    text = "A long paragraph of the article with many words in it. " * 5
    other = "Some more words that stand in this part of the page and say nothing about it."
    parts = ["<form action=x><p>{}</p></form>", "<nav><p>{}</p></nav>", "<footer><p>{}</p></footer>", "<aside><p>{}</p></aside>"]
    parts += [f"<div class='{name}'><p>{{}}</p></div>" for name in (
        "sidebar", "post-footer", "menu", "navigation", "widget", "subscribe-box", "banner", "cookie-notice", "advert", "comments", "search-form")]
    for part in (p.format(other) for p in parts):
        for page in (f"<article><header><h1>Title</h1></header><p>{text}</p>{part}<p>{text}</p></article>",
                     f"<main><div class='has-sidebar'><h1 class='entry-header'>Title</h1><p>{text}</p><p>{text}</p></div>{part}</main>",
                     f"{part}<article><h1>Title</h1><p>{text}</p><p>{text}</p></article>{part}",
                     f"<main><div class='sidebar-layout'><article><h1>Title</h1><p>{text}</p><p>{text}</p></article></div>{part}</main>"):
            assert main_text(page) == f"Title\n{text.strip()}\n{text.strip()}", page


def test_odd_pages(spark):
    pages = [None, "", "<", "<script>x", "<p>Some words <a b='", "<a b='" * 5000, "<div>" * 5000 + "Some words here"]
    rows = spark.createDataFrame(list(enumerate(pages)), "n int, html string").orderBy("n")
    assert [r[0] for r in rows.select(main_text_column(F.col("html"))).collect()] == ["", "", "", "", "Some words", "", "Some words here"]


def test_cut_is_minimal():
    rng = random.Random(2)
    for _ in range(200):
        n = rng.randint(1, 7)
        prices = [rng.randint(-9, 9) for _ in range(n)]
        edges = {(a, b): rng.randint(1, 6) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5}
        cost = lambda side: (sum(p for p, s in zip(prices, side) if p > 0 and not s) - sum(p for p, s in zip(prices, side) if p < 0 and s)
                             + sum(c for (a, b), c in edges.items() if side[a] != side[b]))
        assert cost(source_side(prices, edges)) == min(map(cost, itertools.product([False, True], repeat=n)))
