import time

import numpy as np
import pytest

from memberlens.llm.labelled_pages import labelled_pages
from memberlens.llm.main_text import Page, TextModel, extract_main_text, parse_page, train_text_model

LONG = "This is a sentence of the article, and it goes on for quite a while before it ends. "


def texts(spark, *pages):
    df = spark.createDataFrame([(i, p, "x") for i, p in enumerate(pages)], "id int, html string, text string")
    return [r["text"] for r in extract_main_text(df).orderBy("id").collect()]


def test_messages_give_exact_marginals():
    """Compare with the sum over all assignments of a small tree."""
    rng = np.random.default_rng(1)
    parents = [-1, 0, 0, 1, 1, 2]
    page = Page(parents, [(str(i),) for i in range(6)], [None] * 6, [0] * 6)
    model = TextModel({str(i): rng.normal(size=3) for i in range(6)}, rng.normal(size=(3, 3)))
    total, main = 0.0, np.zeros(6)
    for states in np.ndindex(*[3] * 6):
        weight = np.exp(sum(model.own[str(i)][s] for i, s in enumerate(states)) + sum(model.given[states[p], states[i]] for i, p in enumerate(parents) if p >= 0))
        total += weight
        main += weight * (np.array(states) == 1)
    assert np.allclose(model.marginals(page), main / total)


def test_pages_that_the_model_has_not_seen():
    model = train_text_model(labelled_pages())
    right = n = 0
    for page in map(parse_page, labelled_pages(300, seed=2)):
        for text, label, p in zip(page.text, page.labels, model.marginals(page)):
            if text is not None:
                right, n = right + ((p > 0.5) == label), n + 1
    assert right / n > 0.93


ARTICLE = f"<h1>Title</h1><p>{LONG}{LONG}</p><ul><li>First item</li><li>Plain item</li></ul><p>{LONG}</p><figure><img src='/'><figcaption>A caption</figcaption></figure>"
ASIDES = [
    f'<div id="comments"><h3>Said by readers</h3><p>{LONG}</p><p>Me too.</p></div>',
    f'<section class="comments"><article class="comment"><p>{LONG}{LONG}</p></article><article class="comment"><p>Yes.</p></article></section>',
    f'<div class="sidebar"><h3>About</h3><p>{LONG}</p></div>',
    f'<aside><p>{LONG}</p><ul><li><a href="/">One</a></li><li><a href="/">Two</a></li></ul></aside>',
]


@pytest.mark.parametrize("frame", ["<div id='page'>{}</div>", "<div class='wrapper'><main>{}</main></div>", "<div class='content-sidebar-wrap'>{}</div><footer>Words</footer>", "{}"])
@pytest.mark.parametrize("box", ["<article>{}</article>", "<div class='entry-content'>{}</div>"])
def test_surroundings_in_the_same_frame_as_the_text(spark, frame, box):
    pages = [f"<html><body>{frame.format(box.format(ARTICLE) + aside)}</body></html>" for aside in ASIDES]
    line = LONG.strip()
    assert texts(spark, *pages) == [f"Title\n{LONG}{line}\nFirst item\nPlain item\n{line}\nA caption"] * len(ASIDES)


@pytest.mark.parametrize("page", ["<x>" * 333_000 + "deep", "<a b" * 250_000, "<a b" * 250_000 + '">', "<a '\"" * 200_000 + ">", "<desc>" * 160_000, "<x>" * 150_000 + "</y>" * 150_000])
def test_a_long_page_of_unclosed_tags_takes_little_time(page):
    model = train_text_model(labelled_pages(50))
    start = time.process_time()
    model.marginals(parse_page(page))
    assert time.process_time() - start < 5


def test_article_without_its_surroundings(spark):
    page = (
        '<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body><nav><ul><li><a href="/">One</a></li><li><a href="/b">Two</a></li></ul></nav>'
        f'<!-- ad --><div class="ad">Buy this now.</div><article><h1>Head &amp; line</h1><p><b>{LONG}<br><p>Short\n  one &lt;3.</p><p>{LONG}</article>'
        '<div class="comments"><p>' + LONG + "</p></div><footer>&copy; someone &middot; words</footer></body></html>"
    )
    assert texts(spark, page) == [f"Head & line\n{LONG.strip()}\nShort one <3.\n{LONG.strip()}"]


def test_formulas_drawings_and_stand_ins_are_text(spark):
    rest = LONG.strip()
    bodies = {
        f"<p>{LONG}Then <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p>": f"{rest} Then x=2 holds.",
        f"<p>{LONG}See <svg><title>t</title><desc>made by hand</desc><g><path d='M0'/><text>A</text><text>B</text></g></svg> here.</p>": f"{rest} See A B here.",
        f"<p>{LONG}</p><object data='a.pdf'><p>{LONG}</p></object>": f"{rest}\n{rest}",
        f"<p>{LONG}</p><noscript><p>{LONG}</p></noscript>": f"{rest}\n{rest}",
        f"<p>{LONG}</p><select><option>One<option>Two</select><p>{LONG}</p>": f"{rest}\n{rest}",
        **{f"<p>{LONG}</p><{tag}><p>{LONG}</p>": f"{rest}\n{rest}" for tag in ("math", "svg", "object", "noscript", "select")},
    }
    pages = [f'<body><nav><ul><li><a href="/">One</a></li></ul></nav><article><h1>Title</h1>{b}</article><footer>words</footer></body>' for b in bodies]
    assert texts(spark, *pages) == [f"Title\n{t}" for t in bodies.values()]


def test_odd_pages(spark):
    cut = f"<article><h1>Title</h1><p>{LONG}</p><p>cut of"
    found = texts(spark, None, "", "<", "<p", "</div></p>", cut + "f <a hre", "<div>" * 3000 + "deep", "<!-- open")
    assert found[:2] == ["", ""] and found[5].endswith("cut off")
    assert extract_main_text(spark.createDataFrame([], "html string")).count() == 0
