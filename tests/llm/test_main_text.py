"""Wrappers and main texts of made-up pages."""

import pytest

from quillstat.llm import main_text as M


def texts(spark, pages):
    rows = [(i, "http://host.example/x", page) for i, page in enumerate(pages)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in M.main_texts(df).orderBy("page_id").collect()]


def shape(wrapper):
    """Names in order; + repeated, ? optional, * a slot."""
    return [p["name"] + "+" * p.get("repeated", False) + "?" * (p["pages"] < wrapper["pages"]) + "*" * (p["text"] is None)
            + (f"({' '.join(shape(p))})" if p["parts"] else "") for p in wrapper["parts"]]


def test_wrappers_keep_order_options_repeats_and_slots():
    one = "<h1>Title</h1><p>a</p><p>b</p><table><tr><td>x</table><div>same</div>"
    two = "<h1>Title</h1><p>c</p><ul><li>1<li>2</ul><table><tr><td>y</table><div>same</div>"
    wrapper = M.merged(*(M.wrapper_of(M.parsed(page)) for page in (one, two)))
    assert shape(wrapper) == ["h1", "p+*", "ul?(li+)", "table(tr(td*))", "div"]
    groups = M.wrapper_of(M.parsed("<h2>a</h2><p>b</p><h2>c</h2><p>d</p><h2>e</h2><p>f</p><hr><p>g</p>"))
    assert [p["name"] for p in groups["parts"]] == ["h2", "p"] and len(groups["parts"][0]["text"]) == 16


def test_article_without_a_name_is_found_by_its_slots(spark):
    page = ("<div><p>Our shop sells {fixed}</p></div>{extra}<div><h2>{k} news</h2><p>Story {k} {long}</p><p>End {k}</p></div>"
            "<div><p>Address {fixed}</p></div>")
    pages = [page.format(k=k, fixed="the same things " * 30, long=f"word{k} " * 20, extra="<table><tr><td>Sale</table>" * (k % 2))
             for k in range(6)]
    assert texts(spark, pages) == [f"{k} news\n\nStory {k} {f'word{k} ' * 20}".strip() + f"\n\nEnd {k}" for k in range(6)]


@pytest.mark.parametrize("article, want", [
    ("<p>one</p><svg/><p>two</p><svg a='>' /><p>three</p><svg><path d=''/><text>no</text></svg><p>four", "one\n\ntwo\n\nthree\n\nfour"),
    ("<b>" * 5000 + "deep</b> text</article><footer>no", "deep text"),
    ("<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>after", "deep\n\nafter"),
    ("<div class='side-by-side'>a</div><p class=share-price>b</p><p id=search-results>c", "a\n\nb\n\nc"),
    ("<p>a</p><div class='comment-list wide'>no</div><div class=ad>no</div><ul class='share buttons'><li>no</ul><p>b", "a\n\nb"),
])
def test_everything_in_the_article_is_read(spark, article, want):
    assert texts(spark, [f"<nav>menu</nav><div>hello</div><article>{article}"]) == [want]


def test_a_page_that_names_its_article_otherwise(spark):
    pages = ["<div>x</div><article><p>a</article>", "<div>x</div><main><p>b</main>", "<p>c"]
    assert texts(spark, pages) == ["a", "b", "c"]
