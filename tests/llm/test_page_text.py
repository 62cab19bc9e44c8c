"""Main text of small pages built around known articles."""

from __future__ import annotations

import random
import time

import pytest

from wifilens.llm.page_text import extract_pages, main_text
from wifilens.llm.page_tree import align, leaves, parse_page


def page(article, menu="Home"):
    return (f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body>"
            f"<nav><ul><li><a href='/'>{menu}</a></li></ul></nav><!-- x --><div class=\"ad\">Buy</div>{article}"
            f"<footer>&copy; me</footer></body></html>")


@pytest.mark.parametrize("html, text", [
    (page("<article><h1>A &amp; B</h1><p><b>One\n  two<br>three<br><p>Four</article>"), "A & B\n\nOne two three\n\nFour"),
    (page("<article><p>x<div id='comments'><p>nice!</div><form>name</form></article>"), "x"),
    (page("<article></article>"), ""), ("", ""), ("no markup &lt;", "no markup <"), ("<article><p>cut of", "cut of"),
    ("a<b", "a<b"), ("<p>" * 3000 + "deep", "deep"), ("<div>" * 3000 + "deep", "deep"),
])
def test_elements_alone(html, text):
    assert main_text(html, []) == text


@pytest.mark.parametrize("html, text", [
    (page('<article><header class="entry-header"><h1>Title</h1></header><p>Text</article>'), "Title\n\nText"),
    (page('<article><h1>Title</h1><h2 id="related-work">Related work</h2><p>Text</article>'), "Title\n\nRelated work\n\nText"),
    (page('<div class="has-sidebar"><article><p>Text</article><div class="sidebar">More</div></div>'), "Text"),
    (page('<div class="search-page"><article><p>Text</article></div>'), "Text"),
    (page('<article><div class="has-sidebar"><p>Text</div></article>'), "Text"),
    (page('<div class="social"><h1>Title</h1><p>A long text of its own</div>'), "Title\n\nA long text of its own"),
])
def test_names_never_exclude_the_article(html, text):
    assert main_text(html, []) == text


def test_a_named_section_stays_if_its_text_varies():
    at = lambda text: page(f'<article><h1>{text}</h1><section id="search"><h2>Search</h2><p>{text} is found so</section>'
                           f'<div class="share"><p>Tell your friends</div><div id="comments"><p>{text}? Nice!</div></article>')
    assert main_text(at("Rain"), [parse_page(at("Sun"))]) == "Rain\n\nSearch\n\nRain is found so"


def test_template_without_telling_names():
    plain = lambda text: (f"<body><div><p>Our site<p>All topics</div><div><h1>News</h1><p>{text} one<p>{text} two</div>"
                          f"<div><p>Made by us</div></body>")
    assert main_text(plain("Rain"), [parse_page(plain("Sun"))]) == "News\n\nRain one\n\nRain two"


@pytest.mark.parametrize("length", [5, 150, 400, 1500])
def test_a_notice_above_the_menu_of_a_flat_page(length):
    menu = "".join(f"<p>Topic {i}" for i in range(20))
    flat = lambda name, top="": f"<body>{top}{menu}{''.join(f'<p>{name} {i}' for i in range(length))}<p>Made by us</body>"
    text = main_text(flat("Rain", "<p>Closed today"), [parse_page(flat("Sun"))])
    assert text.split("\n\n") == ["Closed today", *(f"Rain {i}" for i in range(length))]


@pytest.mark.parametrize("depth", [3, 70, 5000])
def test_a_menu_at_any_depth(depth):
    deep = lambda text: f"<body>{'<div>' * depth}<div><p>Our site<p>Topics</div><div><p>{text} one<p>{text} two</div></body>"
    assert main_text(deep("Rain"), [parse_page(deep("Sun"))]) == "Rain one\n\nRain two"


def test_a_sentence_that_two_articles_share_stays():
    flat = lambda text: f"<body><p>Home<p>About<p>{text} one<p>The weather today<p>{text} two<p>Made by us</body>"
    assert main_text(flat("Rain"), [parse_page(flat("Sun"))]) == "Rain one\n\nThe weather today\n\nRain two"


def test_a_notice_inside_the_articles_goes():
    at = lambda text: page(f"<main><h1>{text}</h1><p>{text} came over the hills in the morning<p>Subscribe to us today"
                           f"<h2>Summary</h2><p>{text} will stay for some days</main>")
    clean = "Rain\n\nRain came over the hills in the morning\n\nSummary\n\nRain will stay for some days"
    others = [parse_page(at(name)) for name in ("Sun", "Snow", "Fog")]
    assert main_text(at("Rain"), others) == clean
    # With an edited copy among them, too few pages have articles of their own.
    copy = parse_page(at("Rain").replace("some days", "a week"))
    assert main_text(at("Rain"), [copy, *others[:2]]) == clean.replace("\n\nSummary", "\n\nSubscribe to us today\n\nSummary")


def test_time_grows_with_a_table():
    table = lambda text: (f"<body><p>Home<table>{''.join(f'<tr><td>{text} {i}<td>{i % 7}<td>{i % 5}' for i in range(10000))}"
                          f"</table></body>")
    before = time.process_time()
    align(parse_page(table("Rain")), parse_page(table("Sun")))
    assert time.process_time() - before < 6


def matched(a, b):
    """The largest common tree by plain tree matching over all pairs of children."""
    if a.tag != b.tag:
        return 0
    best = [[0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    for i, x in enumerate(a.children):
        for j, y in enumerate(b.children):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + matched(x, y))
    return 1 + best[-1][-1]


def test_never_matches_more_than_all_pairs_allow():
    rng = random.Random(4)

    def some(depth):
        return "".join(f"<{t}>{some(depth - 1) if t == 'div' and depth else rng.choice('abcdef')}</{t}>"
                       for t in rng.choices(["div", "p", "li"], k=rng.randint(1, 4)))
    for _ in range(200):
        a, b = parse_page(some(2)), parse_page(some(2))
        score, same = align(a, b)
        assert score <= matched(a, b) and len({id(leaf) for leaf in same}) == len(same)
        texts = [leaf.text for leaf in leaves(b)]
        assert all(texts.count(leaf.text) for leaf in same)
        assert align(a, a) == (matched(a, a), leaves(a))


def test_pages_of_a_host(spark):
    rows = [(i, "http://a.example/x", page(f"<article><p>Text {i}</article>"), 1) for i in range(5)]
    rows += [(9, None, None, 1), (10, "nonsense", page("<article>q</article>"), 1), (10, "nonsense", page("<article>q</article>"), 1)]
    got = sorted((r.page_id, r.text) for r in extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string, host int")).collect())
    assert got == [*((i, f"Text {i}") for i in range(5)), (9, ""), (10, "q"), (10, "q")]
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
