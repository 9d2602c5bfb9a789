"""Main text of made-up pages."""

import time

from pagetide.llm import html_extract

ARTICLE = "<h1>A title</h1><p>First  &amp; <b>bold</b>\n words, many of them, to read.</p><p>Second<br>line of the text &lt;here&gt;.</p>"
TEXT = "A title\nFirst & bold words, many of them, to read.\nSecond line of the text <here>."
FRAME = (
    "<html><head><title>t</title><style>p{{}}</style><script>var a='</p><article>';</script></head><body>"
    "<header>Site name</header><nav><a href='/'>Home</a></nav><div class='ad'>Buy this now</div>{}"
    "<div id='comments'><p>Reader: I liked it very much indeed, thank you all.</p></div><footer>&copy; us</footer></body></html>"
)


def test_article_without_its_surroundings():
    weights = html_extract.Weights()
    for opening, closing in (("<article>", "</article>"), ("<main>", "</main>"), ("<div class='post'>", "</div>")):
        assert html_extract.extract(FRAME.format(opening + ARTICLE + closing), weights) == TEXT
    inner = ARTICLE.replace("<p>Second", "<aside>Read also: more</aside><form><input>Sign up</form><p>Second")
    assert html_extract.extract(FRAME.format(f"<article>{inner}</article>"), weights) == TEXT


def test_names_alone_drop_no_article_text():
    weights = html_extract.Weights()
    sections = ARTICLE.replace("<h1>", "<h1 id='related-work'>").replace("<p>Second", "<section id='search-methods'><p>Second") + "</section>"
    for opening, closing in (
        ("<article class='post comments-open'>", "</article>"),
        ("<article class='post sponsored'>", "</article>"),
        ("<div class='content has-sidebar'>", "</div>"),
        ("<div class='content widget'>", "</div>"),
        ("<div id='menu'><article>", "</article></div>"),
    ):
        assert html_extract.extract(FRAME.format(opening + ARTICLE + closing), weights) == TEXT, opening
    assert html_extract.extract(FRAME.format(f"<article>{sections}</article>"), weights) == TEXT
    long = "<p>" + "many words of a section " * 20 + "</p>"
    page = FRAME.format(f"<div class='post'>{long}<section id='search-methods'><h2 id='search'>Search</h2>{long}</section></div>")
    assert html_extract.extract(page, weights).count("section") == 40
    # Comments that outweigh the article stay out.
    assert html_extract.extract(FRAME.format(f"<div class='post'>{long}</div><div class='comments'>{long.replace('section', 'reader') * 3}</div>"), weights).count("reader") == 0


def test_articles_keep_all_their_text():
    weights = html_extract.Weights()
    lead, rest = ARTICLE.split("<p>Second")
    rest = "<p>Second" + rest
    # The title and the lead stand before an inner article element.
    for outer in ("main", "article"):
        assert html_extract.extract(FRAME.format(f"<{outer}>{lead}<article>{rest}</article></{outer}>"), weights) == TEXT
    # A page's main element can hold more than the article.
    stories = "<div><p>" + "<a href='/s'>another story to read</a> " * 40 + "</p></div>"
    assert html_extract.extract(FRAME.format(f"<main><article>{ARTICLE}</article>{stories}</main>"), html_extract.Weights(linked=0.1)) == TEXT
    # Words in attribute values and names of inline elements hide nothing.
    for p in ("<p title='The hidden door'>", "<p data-x='display:none'>"):
        assert html_extract.extract(FRAME.format(f"<article>{ARTICLE.replace('<p>', p)}</article>"), weights) == TEXT
    code = "<pre>x = 1 <span class='token comment'># one</span></pre>"
    assert html_extract.extract(FRAME.format(f"<article>{ARTICLE}{code}</article>"), weights) == TEXT + "\nx = 1 # one"
    for hidden in ("<p hidden>", "<p aria-hidden=true>", "<p style='color: red; display : none'>"):
        assert html_extract.extract(FRAME.format(f"<article>{ARTICLE}{hidden}unseen</p></article>"), weights) == TEXT


def test_nested_articles_take_time_in_proportion():
    deep = "<article>" * 20000 + "word" + "</article>" * 20000
    start = time.process_time()
    assert html_extract.extract(deep, html_extract.Weights()) == "word"
    assert time.process_time() - start < 5


def test_best_region_has_the_highest_sum():
    import random

    draw = random.Random(1)
    for _ in range(300):
        scores = [draw.randrange(-5, 6) for _ in range(draw.randrange(1, 12))]
        a, b = html_extract.best_region(scores)
        every = [sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1)]
        assert sum(scores[a:b]) == max(every)


def test_odd_pages(spark):
    rows = [(1, "u", None, 1), (2, None, "", 2), (None, "u", "plain words only", 3), (4, "u", "<p>open <b>tags &amp; <", 4), (4, "u", FRAME.format(f"<article>{ARTICLE}</article>"), 5), (5, "u", "<" * 50000, 6), (6, "u", "<div>" * 20000 + "deep", 7)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    got = [r.text for r in html_extract.main_text(pages, html_extract.fit(pages)).collect()]
    assert got[:3] == ["", "", "plain words only"] and got[4] == TEXT and got[6] == "deep"
    assert html_extract.main_text(pages.limit(0), html_extract.fit(pages.limit(0))).count() == 0
