"""Main text of made-up pages with and without a shared site template."""

from __future__ import annotations

import random
import time

import pytest
from rows import words

from tallyhop.llm import page_text

SCHEMA = "page_id long, url string, html string"


def texts(spark, pages):
    rows = [(i, url, html) for i, (url, html) in enumerate(pages)]
    return {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_markup_and_noise(spark):
    cases = {
        None: "", "": "", "plain  text": "plain text", "<article>a<b>b</b> c</article>": "ab c",
        "<article><p>a &amp; b&#33;&nbsp;x<p>next<br>line</article><p>after": "a & b! x next line",
        "<head><title>T</title></head><body><nav>m</nav><main><h1>H</h1><ul><li>1<li>2</ul></main>": "H 1 2",
        "<article><p>x</p><div class='ad box'>buy</div><section id=comments><p>c</p></section><p>y</article>": "x y",
        "<article>a<script>if (a < b) {'</p>'}</script>b<!-- c > d -->e<style>p{}</style></article>": "abe",
        "<header>site</header><article><header><h1>T</h1></header>x<form>f</form></article>": "T x",
        "<div hidden>h</div><article>5 < 6 <a title='>'>l</a></article>": "5 < 6 l",
        "<article>cut <p": "cut",
    }
    got = texts(spark, [("no host", page) for page in cases])
    assert {page: got[i] for i, page in enumerate(cases)} == cases


def test_repeated_branches_of_a_site_are_removed(spark):
    rng, pages, expected = random.Random(11), [], []
    for i in range(40):
        first, second = " ".join(words(rng, 30)), " ".join(words(rng, 20))
        pages.append((f"https://site.example/{i}",
                      f"<body><div class=top>All topics</div><div class=story><p>{first}</p><p>{second}</p>"
                      f"<div class=end>Read our other stories</div></div></body>"))
        expected.append(f"{first} {second}")
    got = texts(spark, pages)
    assert [got[i] for i in range(40)] == expected


def test_empty_table_and_long_page(spark):
    assert page_text.extract(spark.createDataFrame([], SCHEMA)).count() == 0
    page = "<article>" + "<p>word</p>" * 50_000 + "</article>"
    assert len(texts(spark, [("http://a.example/", page)])[0].split()) == 50_000


def test_copies_of_one_article_keep_their_text(spark):
    page = "<html><body><nav>Home</nav><div><p>The only article.</p><p>Its end.</p></div></body></html>"
    rows = [(i, f"http://mirror.example/{i}", page) for i in range(12)]
    got = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in got} == {"The only article. Its end."} and len(got) == 12


def test_class_names_count_as_a_whole(spark):
    cases = {
        '<div class="content has-sidebar"><p>text</p></div>': "text",
        '<article class="post comments-open"><p>text</p></article>': "text",
        '<div><p>text</p><div class="site-footer">f</div><div id="cookie-notice">c</div><div class="wide ads">a</div></div>': "text",
        "<article>un<img src=x>broken <span>li<wbr>ne</span><br>next</article>": "unbroken line next",
    }
    got = texts(spark, [("no host", page) for page in cases])
    assert {page: got[i] for i, page in enumerate(cases)} == cases


def test_headings_that_articles_share_stay(spark):
    rng, pages, expected = random.Random(5), [], []
    for i in range(12):
        needed, steps = " ".join(words(rng, 12)), " ".join(words(rng, 30))
        pages.append((f"https://recipes.example/{i}",
                      f"<article><h1>Dish {i}</h1><h2>Ingredients</h2><ul><li>{needed}</ul><h2>Method</h2><p>{steps}</p>"
                      f"<div><h3>Read on</h3><span>More of our dishes</span></div></article>"))
        expected.append(f"Dish {i} Ingredients {needed} Method {steps}")
    got = texts(spark, pages)
    assert [got[i] for i in range(12)] == expected


def test_one_article_under_many_dates(spark):
    body = "The same words stand on every page of this host, and only their dates are new. " * 3
    pages = [(f"http://mirror.example/{i}", f"<div><span>May {i}</span><p>{body}</p></div>") for i in range(12)]
    got = texts(spark, pages)
    assert [got[i] for i in range(12)] == [f"May {i} {body.strip()}" for i in range(12)]


@pytest.mark.parametrize("tag", ["font", "div", "p", "li"])
def test_unclosed_tags_take_time_in_proportion(tag):
    started = time.process_time()
    blocks, _ = page_text.parse(f"<article>{f'<{tag}>word ' * 50_000}</b></i>")
    assert time.process_time() - started < 3
    assert len(" ".join(b.text for b in blocks).split()) == 50_000
