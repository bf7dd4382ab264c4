"""Main text of pages and the URL filter; all pages and names here are made up for the test."""

from weft.llm.site_style_tree import Page, extract_text
from weft.llm.url_filter import UrlRule, judge_urls, likeliest_words, text_word_counts

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p><article>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><div class="ad">Buy</div>
<article><h1>Title &amp; more</h1><p><b>First   line<br>goes on &eacute;.<p>Second<script>x()</script> part.</p>
<aside>See also</aside><form><input>Name</form><ul><li>one<li>two</ul><div id="comments"><p>Nice post!</p></div></article>
<div class="cookie-notice">We use cookies</div><footer>&copy; Site</footer>"""


def test_keeps_only_the_article():
    assert Page(PAGE).text().split("\n\n") == ["Title & more", "First line goes on é.", "Second part.", "one", "two"]
    for html, text in (("", ""), ("plain", "plain"), ("<p>a<p>b", "a\n\nb"), ("<nav>x</nav>", ""), ("<div", "")):
        assert Page(html).text() == text


def test_names_do_not_remove_the_main_content():
    text = "<h1>Title</h1><p>Some text of the article.</p>"
    for html in (f'<article class="post no-sidebar">{text}</article>', f'<article class="hentry tag-social">{text}</article>',
                 f'<div id="content" class="has-comments"><article>{text}</article></div>', f'<div class="widget">{text}</div>'):
        page = f'<body><div class="cookie-notice">We use cookies</div>{html}<div id="comments"><article class="comment">Nice</article></div>'
        assert Page(page).text() == "Title\n\nSome text of the article."


def test_names_with_words_of_layout():
    text = "<h1>Title</h1><p>Some text of the article, longer than all that is around it.</p>"
    for name in ("comment-list", "comments-area", "comment-body", "related-posts", "sidebar-right", "site-footer", "ad-slot", "cookie-bar"):
        part = f'<div class="{name}"><p>Not of the article</p></div>'
        for page in (f"<article>{text}{part}</article>", f"<article>{text}</article>{part}", f'<form action="/"><article>{text}</article>{part}</form>'):
            assert Page(f"<body>{page}</body>").text() == "Title\n\nSome text of the article, longer than all that is around it.", (name, page)


def test_removes_branches_that_repeat_across_a_site(spark):
    pages = [(i, f"http://a.test/{i}", f"<body><div class='x'>Always the same</div><div class='y'>Text {i}</div></body>", "u")
             for i in range(40)]
    copies = [(100 + i, "http://b.test/", "<body><p>Copy of one page</p></body>", "u") for i in range(40)]
    odd = [(200, None, None, "u"), (201, "http://a.test/", "", "u"), (202, None, "<p>no host", "u"), (202, None, "<p>no host", "u")]
    found = extract_text(spark.createDataFrame(pages + copies + odd, "page_id long, url string, html string, host string"))
    texts = [(r["page_id"], r["text"]) for r in found.collect()]
    assert sorted(texts) == sorted([(i, f"Text {i}") for i in range(40)] + [(100 + i, "Copy of one page") for i in range(40)]
                                   + [(200, ""), (201, ""), (202, "no host"), (202, "no host")])


def test_keeps_recurring_parts_of_articles(spark):
    def page(i, tag):
        return (f"<body><div class='top'>Always the same</div><{tag} class='post'><h2>Summary</h2><p>Text {i} is not like the others</p>"
                f"</{tag}><div class='kind'>Kind {i % 4}</div>")

    rows = [(i, f"http://{tag}.test/{i}", page(i, tag)) for tag in ("article", "div") for i in range(1200)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    for r in found.collect():
        text = f"Summary\n\nText {r['page_id']} is not like the others"
        assert r["text"] == (text if "article" in r["url"] else f"{text}\n\nKind {r['page_id'] % 4}")


def test_splits_names_into_words():
    counts = {"cheap": 50, "flight": 40, "deals": 30, "he": 500, "a": 900, "flights": 5}
    assert likeliest_words("cheapflightdeals", counts, 2000) == ["cheap", "flight", "deals"]
    assert "".join(likeliest_words("zzcheapqq", counts, 2000)) == "zzcheapqq" and likeliest_words("", counts, 10) == []


def test_rules_and_classifier(spark):
    rules = [UrlRule("allow", "com"), UrlRule("block", "shop.com", "/ads/"), UrlRule("block", "bad.test")]
    urls = {"http://News.com/a": ("com/", "allow"), "https://x.shop.com/ads/1?q": ("shop.com/ads/", "block"),
            "http://notshop.com/ads/": ("com/", "allow"), "http://com": (None, None), None: (None, None), "": (None, None),
            "mailto:x": (None, None), "http://cheapcasino.bad.test/win": ("bad.test/", "block"),
            "http://casinocheap.org/win": (None, "block"), "http://dailynews.org/a": (None, "allow")}
    rows = [(i % 97, u, "<p>cheap casino daily news casino</p>", "x") for i, u in enumerate([*urls] * 3 + ["http://dailynews.com/a"] * 9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, verdict string")
    found = judge_urls(pages, rules, text_word_counts(pages["html"], pages)).collect()
    assert len(found) == len(rows)
    for r in found:
        rule, verdict = urls.get(r["url"], ("com/", "allow"))
        assert r["rule"] == rule and r["verdict"] == (verdict or r["verdict"])
        if r["url"] == "http://News.com/a":
            assert (r["host"], r["path"]) == ("news.com", "/a")
        if r["url"] in (None, "", "mailto:x"):
            assert (r["host"], r["path"]) == ("", "")
    assert judge_urls(pages.limit(0), rules, text_word_counts(pages["html"], pages)).count() == 0
