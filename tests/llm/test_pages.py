"""Main text of made-up pages with every kind of part that does not belong to an article."""

from wardflow.llm.pages import extract_pages, main_text

LONG = "This is the story of a town that was built on a hill and of the people who have lived in it."
PAGE = f"""<!DOCTYPE html><html><head><title>Title</title><style>p{{margin:0}}</style><script>var t="</p>";</script></head><body>
<header><a href="/">Home of the site</a></header><nav><ul><li><a href="/a">News</a></ul></nav><!-- <p>gone</p> -->
<div class="cookie-notice">We use cookies on this site and you have to agree to all of them before you read on.</div>
<article><h1>A &amp; B</h1><p>{LONG}<br>Next&nbsp;line</p><p>wo<b>rd</b><p>Short.<table><tr><td>x|y</td></tr></table>
<div class="ad">{LONG}</div><form>{LONG}<input></form><ul><li><a href="/r">More of this</a></li></ul>
<section id="comments"><p>{LONG}</p></section>Tail > end</article>
<aside>{LONG}</aside><footer>&copy; the town</footer></body></html>"""


def test_article_without_everything_else():
    assert main_text(PAGE) == f"A & B {LONG} Next line word Short. x|y Tail > end"


def test_pages_without_article_element():
    menu = "".join(f'<div><a href="/{i}">Entry {i} of the menu</a></div>' for i in range(9))
    junk = "<div>" + "zzz xxx qqq " * 20 + "</div>"
    assert main_text(f"{menu}<h2>Head</h2><div>{LONG}</div><div>So.</div>{junk}<p>gone</p>{junk}") == f"Head {LONG} So."
    assert main_text("<p>Only this</p>") == "Only this"


def test_names_that_only_hold_a_side_word():
    page = f'''<div class="layout has-sidebar"><div><p>{LONG}</p><h2 id="related-work">Work</h2><h2 id="comments">Views</h2>
<section id="share-prices"><p>{LONG}</p></section><div class="overflow-hidden">{LONG}</div>%s</div></div>'''
    aside = f'<div class="comment-list">{LONG}</div><div id="right-sidebar">{LONG}</div><div class="big adSlot">{LONG}</div>'
    assert main_text(page % aside) == f"{LONG} Work Views {LONG} {LONG}"
    assert main_text(f"<article>{page % aside}</article>") == f"{LONG} Work Views {LONG} {LONG}"


def test_articles_inside_side_names():
    teaser = f"<article>Teaser. {LONG}</article>"
    assert main_text(f'<p>Home</p><div class="sidebar"><main>{LONG}<div class="ad">{LONG}</div></main></div>') == LONG
    for name in ("sidebar", "comments", "related-posts"):
        assert main_text(f'<article>{LONG}</article><div class="{name}">{teaser}</div>') == LONG
        assert main_text(f'<div>{LONG * 3}</div><div class="{name}">{teaser}</div>') == LONG * 3


def test_comments_and_adverts_marked_on_any_element():
    comments = f'<article class="comment"><p>{LONG}</p></article><ul><li class="comment"><p>{LONG}</p><ul><li>Reply</li></ul><p>{LONG}<li>Point</ul>'
    assert main_text(f'<main><h1>Head</h1><p>{LONG} <span class="advert">Buy <span>it</span> now</span>Yes.</p>{comments}<p>End</main>') == (
        f"Head {LONG} Yes. Point End")
    assert main_text(f'<article class="post"><ul><li><p>One<li>Two<ul><li>Three</ul></ul>{LONG}</article>') == f"One Two Three {LONG}"


def test_pages_in_languages_without_listed_stop_words():
    menu = "".join(f'<div><a href="/{i}">Entry {i} of the menu</a></div>' for i in range(3))
    for text in ("这座小城建在山上，许多人世代居住在这里。" * 6, "Этот город был построен на холме, и люди живут в нём уже много лет подряд. " * 2):
        assert main_text(f"{menu}<div>{text}</div><div>{text}</div>{menu}") == f"{text.strip()} {text.strip()}"


def test_odd_rows(spark):
    rows = [(1, None), (1, ""), (None, "<p"), (2, "plain"), (3, "<article>" + "word " * 100_000 + "</article>"), (4, "<p a='x>y</p>")]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'u' as url", "1 as text")
    got = extract_pages(pages).collect()
    assert [(r.page_id, r.url) for r in got] == [(i, "u") for i, _ in rows]
    assert [len(r.text) for r in got] == [0, 0, 2, 5, 499_999, 1]
    assert extract_pages(pages.limit(0)).count() == 0
