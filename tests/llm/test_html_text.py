"""Main text of made-up pages that share a template."""

import json
import time

from cardsentry.llm import html_text


def page(title, *paragraphs, extra="", close=True):
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    return (
        f"<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style></head><body>"
        f'<nav><ul><li><a href="/a>b">Home</a></li><li>{title}</li></ul></nav><script>var t="</p><p>no";</script>'
        f'<div class="ad">Buy {title}</div><article><h1>{title}</h1>{body}{extra}'
        + '</article><footer>&copy; us</footer></body></html>' * close
    )


PAGES = [page("One", "a&nbsp;b &amp;\n c"), page("Two", "d", "<b>e</b>f<br>g", extra='<div class="comments"><p>Nice!</p></div>'), page("Three", close=False)]
TEXTS = ["One a b & c", "Two d ef g", "Three"]


def test_wrapper_has_optional_and_repeated_elements_and_slots():
    wrapper = html_text.read_wrapper(html_text.infer_wrapper(PAGES))
    body = wrapper.parts[1]
    assert [part.name for part in body.parts] == ["nav", "div ad", "article", "footer"]
    items = body.parts[0].parts[0].parts[0]
    assert (items.name, items.repeated, items.text) == ("li", True, None)
    assert body.parts[3].text == "&copy; us" and body.parts[3].optional
    comments = body.parts[2].parts[0]
    assert comments.optional and comments.role == html_text.FURNITURE


def test_texts_of_all_pages(spark):
    rows = [(i, f"https://Site.example/{i}", html, "x") for i, html in enumerate(PAGES * 2)]
    rows += [(10, None, PAGES[0], "x"), (11, "https://site.example/", None, "x"), (12, "no address", "", "x"), (13, "http://b.example", "<p>just text", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = html_text.extract_main_text(pages, sample=2)
    assert found.columns == ["page_id", "url", "html", "host", "text"]
    assert {row.page_id: row.text for row in found.collect()} == dict(enumerate(TEXTS * 2)) | {10: TEXTS[0], 11: "", 12: "", 13: "just text"}
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_elements_that_no_sample_had():
    wrapper = html_text.read_wrapper(html_text.infer_wrapper(PAGES[:1]))
    late = page("Four", "x", extra='<aside>no</aside><section>y</section><form>no</form><div id="share-bar">no</div>')
    assert html_text.main_text(late, wrapper) == "Four x y"
    assert json.loads(html_text.infer_wrapper([""]))[0] == "page"


def test_long_and_broken_pages():
    wrapper = html_text.read_wrapper(html_text.infer_wrapper(PAGES))
    assert html_text.main_text(page("T", *["w"] * 50_000), wrapper) == "T" + " w" * 50_000
    assert html_text.main_text('<article>a < b <a href="x>c', wrapper) == 'a < b <a href="x>c'
    assert html_text.main_text("<article>" + "<div>" * 300 + "deep", wrapper) == "deep"


def test_class_names_count_whole_and_never_for_the_article():
    text = '<body class="right-sidebar"><article class="post comments"><div class="has-comments">a</div><div class="comments">no</div></article>'
    assert html_text.main_text(text, html_text.read_wrapper(html_text.infer_wrapper([text]))) == "a"
    text = '<body class="sidebar"><div>b</div><div id="share-bar">no</div>'
    assert html_text.main_text(text, html_text.read_wrapper(html_text.infer_wrapper([text]))) == "b"


def test_text_that_all_pages_of_a_host_share_is_furniture():
    top = '<div class="masthead">Daily<ul><li>Home</li><li>About</li></ul></div>'
    pages = [f'<body>{top}<div class="story">{text}<table><td>Price</td><td>{text}</td></table></div></body>' for text in "abcd"]
    wrapper = html_text.read_wrapper(html_text.infer_wrapper(pages))
    assert [html_text.main_text(page, wrapper) for page in pages] == [f"{text} Price {text}" for text in "abcd"]
    assert html_text.main_text(pages[0].replace("Daily", "News"), wrapper) == "News a Price a"
    assert html_text.main_text(f"<body>{top}</body>", wrapper) == "Daily Home About"
    versions = html_text.read_wrapper(html_text.infer_wrapper(pages[:1] * 5))
    assert html_text.main_text(pages[0], versions) == "Daily Home About a Price a"


def test_article_text_that_pages_share_stays():
    note = '<div class="summary">Read with care.</div>'
    pages = [f"<body><article>{note}<div>{text}</div></article></body>" for text in "abcd"]
    wrapper = html_text.read_wrapper(html_text.infer_wrapper(pages))
    assert html_text.main_text(pages[0], wrapper) == "Read with care. a"


def test_comments_and_menus_by_compound_names():
    odd = '<div class="user-comments">no</div><section id="discussion">no</section><div class="top-links">no</div><div class="links">yes</div>'
    text = f'<article>a{odd}<div id="item-7">b</div></article>'
    assert html_text.main_text(text, html_text.read_wrapper(html_text.infer_wrapper([text]))) == "a yes b"


def test_deep_and_wide_pages_take_little_time():
    started = time.perf_counter()
    deep = "<article>x" + "<div>" * 100_000 + "deep" + "</div>" * 100_000 + "end</article><footer>no</footer>"
    lists = ["<article>" + "".join(f'<li id="i{k}-{n}">{n}</li>' for n in range(50_000)) + "</article>" for k in range(2)]
    for pages, text in (([deep], "x deep end"), (lists, " ".join(map(str, range(50_000))))):
        assert html_text.main_text(pages[0], html_text.read_wrapper(html_text.infer_wrapper(pages))) == text
    assert time.perf_counter() - started < 30
