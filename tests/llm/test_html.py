import os
import re
from html import unescape

from carelake.llm import html, jobs

ARTICLE = """<!DOCTYPE html><html><head><title>T &amp; U</title><script>var t="</p>";</script></head><body class="has-sidebar">
<nav><ul><li><a href="/a">A</a></li></ul></nav><div class="ad">Buy</div><header>Site</header>
<article><header><h1>T &amp; U</h1></header><p><b>Bold start.<br><p>Two\n  <i>words</i>&#33;</p><div>Loose <p>inner</p> tail</div>
<form>mail</form><p class="notice">Notice</p><section id="comments"><p>First!</p></section></article>
<article class="comment">Me too</article><footer>&copy; site</footer></body></html>"""


def test_article_text_only():
    assert html.Page(ARTICLE).main_text() == "T & U\nBold start.\nTwo words!\nLoose\ninner\ntail"
    for text in ("", "<p>", "<!-- x -->", "</div></p>", "<script>never closed", "<table><tr><td>"):
        assert html.Page(text).main_text() == ""
    assert html.Page("plain &lt;text").main_text() == "plain <text"
    assert len(html.Page("<div>" * 3000 + "deep").main_text()) == 4


def test_names_drop_only_what_they_name():
    article = "<article><h2 id='related-work'>Related</h2><section id='search-methods'>A<h3 id='search'>B</h3></section></article>"
    for name in ("content has-sidebar", "sidebar", "related-work"):
        assert html.Page(f"<div class='{name}'>{article}</div>").main_text() == "Related\nA\nB"
    assert html.Page(f"<div class='promo'><article>Teaser</article></div>{article}").main_text() == "Related\nA\nB"
    assert html.Page(f"{article}<div class='comments'><article>Me too</article></div>").main_text() == "Related\nA\nB"
    page = "<div class='site-footer'>x</div><div id='left-sidebar'>x</div><div class='has-sidebar'>Text</div>"
    assert html.Page(page).main_text() == "Text"
    assert html.Page("<div>Story</div><div class='related'><article>Teaser</article></div>").main_text() == "Story\nTeaser"


def test_elements_without_end_tags_end_where_the_next_starts():
    for page, text in (
            ("<ul><li class='ad'>Buy<li>Real item<li>Second</ul><p>End</p>", "Real item\nSecond\nEnd"),
            ("<ul><li>A<ul><li class='ad'>Buy<li>B</ul><li>C</ul>", "A\nB\nC"),
            ("<dl><dt class='ad'>Buy<dd>Meaning<dt>Word<dd class='ad'>Buy</dl>End", "Meaning\nWord\nEnd"),
            ("<table><tr class='ad'><td>Buy<tr><th>A<td class='ad'>Buy<td>B<tbody><tr><td>C</table>D", "A\nB\nC\nD"),
            ("<table><tr><td class='ad'><table><tr><td>Buy<td>Buy</table>Buy<td>B</table>", "B")):
        assert html.Page(f"<article>{page}</article>").main_text() == text


def test_comments_go_whatever_they_are_called():
    for attrs in ("class='reader-comments'", "id='disqus_thread'", "class='x wp-comment-list'", "itemprop='comment'",
                  "itemscope itemtype='https://schema.org/Comment'"):
        assert html.Page(f"<article><p>Story</p><div {attrs}><p>First!</p></div></article>").main_text() == "Story"
    page = "<article class='has-comments'><pre>x = 1 <span class='comment'># one</span></pre></article>"
    assert html.Page(page).main_text() == "x = 1 # one"


def test_templates_at_the_end_of_articles(spark):
    # Made up for the test: boxes of the site end its articles, and some articles end with the same quotation.
    page = ("<title>{0}</title><article><div><div>Quote</div><p>Story {0}</p>{1}<div>Read <b>on</b> in our app</div></div>"
            "<ul><li>Print<li>Mail</ul></article>")
    rows = [(i, "http://a/", page.format(i, "<div>Often quoted</div>" if i < 5 else "")) for i in range(12)]
    table = spark.createDataFrame(rows, "page_id int, url string, html string")
    texts = {r["page_id"]: r["text"] for r in html.main_text(table).collect()}
    assert texts == {i: f"Quote\nStory {i}" + ("\nOften quoted" if i < 5 else "") for i in range(12)}
    assert html.Page(rows[9][2]).main_text() == "Quote\nStory 9\nRead on in our app\nPrint\nMail"
    few = html.main_text(table.where("page_id < 4")).where("text LIKE '%Mail'")
    assert few.count() == 4


def test_templates_of_a_host_are_deleted(spark):
    # Made up for the test: a host without telling tags or classes.
    page = "<title>{0}</title><div><span>Our site</span></div><div><p>Story {0}</p></div><div>Terms</div>"
    rows = [(i, "http://a/x", page.format(i)) for i in range(8)]
    rows += [(20 + i, "http://a/y", page.format("copy")) for i in range(9)]
    rows += [(40, "http://b/", page.format(40)), (41, None, None), (42, "no url", "<article>ok</article>"), (42, None, "")]
    table = spark.createDataFrame(rows, "page_id int, url string, html string").selectExpr("*", "1 AS host", "2 AS text")
    out = html.main_text(table)
    assert out.columns.count("text") == 1
    got = sorted((r["page_id"], r["text"]) for r in out.collect())
    assert got == sorted([(i, f"Story {i}") for i in range(8)] + [(20 + i, "Story copy") for i in range(9)]
                         + [(40, "Our site\nStory 40\nTerms"), (41, ""), (42, "ok"), (42, "")])
    assert html.main_text(table.limit(0)).count() == 0


def test_articles_in_a_common_frame_stay(spark):
    # Made up for the test: all that a host's pages have is in one element.
    page = "<title>{0}</title><div id=page><nav>Menu</nav><{1}><p>Story {0}</p></{1}><footer>Terms</footer></div>"
    rows = [(i, f"http://{tag}/", page.format(i, tag)) for i in range(8) for tag in ("article", "main")]
    out = html.main_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    assert sorted((r["page_id"], r["text"]) for r in out.collect()) == [(i, f"Story {i}") for i in range(8) for _ in "ab"]


def test_templates_without_telling_titles_and_beside_articles(spark):
    # Made up for the test.
    plain = "{1}<div>Our site</div><div><p>Story {0}</p></div><p>By <b>Ann</b></p><div><a>Home</a> <a>Page {0}</a></div>"
    main = ("<title>{0}</title><main><h1>Head {0}</h1><div>Links</div><article><div>Quote</div>Story {0}</article>"
            "<div><div>Notice</div></div></main>")
    copy = "<title>{1}</title><div>Our site</div><div>Long story</div><div>Seen {0} times</div>"
    rows = [(i, f"http://{host}/", page.format(i, title)) for i in range(8) for host, page, title in
            (("untitled", plain, ""), ("same", plain, "<title>Site</title>"), ("main", main, ""), ("copies", copy, "A"))]
    rows += [(9, "http://copies/", copy.format(9, "B").replace("Long", "Other"))]
    out = html.main_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    got = {(r["url"][7:-1], r["page_id"]): r["text"] for r in out.collect()}
    for i in range(8):
        assert got["untitled", i] == got["same", i] == f"Story {i}\nPage {i}"
        assert got["main", i] == f"Head {i}\nQuote\nStory {i}"
        assert got["copies", i] == f"Long story\nSeen {i} times"


def test_main_without_an_article_is_one():
    page = "<main><div>Quote</div><p>Story</p></main>"
    assert not html.Page(page).subtrees
    assert len(html.Page(page.replace("Story", "<article>Story</article>")).subtrees) == 1


def test_pages_give_their_articles(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    out = jobs.page_text_job(spark, folder).collect()
    assert len(out) == len(pages)
    for row in out:
        inner = re.search("<article>(.*)</article>", pages[row["page_id"]] or "", re.S)
        blocks = re.split(r"</?(?:h1|p)>", re.sub("</?b>|<br>", " ", inner[1])) if inner else []
        assert row["text"] == "\n".join(b for x in blocks if (b := " ".join(unescape(x).split())))
        assert row["n_chars"] == len(row["text"])
