import html
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from needledrop.llm import html_extraction, lstm, queries
from needledrop.llm.html_blocks import parse_blocks
from needledrop.llm.html_extraction import (
    extract_texts,
    extract_main_text,
    train_labeller,
)
from tests.llm.support import random_prose, with_conflicting_columns
from tests.support import to_multiset, get_data_dir, frame, read_table_rows

PAGE_SCHEMA = "page_id long, html string"
MENU = "<ul>" + "<li><a href='/'>{short}</a>" * 5 + "</ul>"
# Synthetic fragments of malformed HTML.
HTML_FRAGMENTS = '<p> </p> <li> <td> <b> </b> <svg> </svg> <![ if <! <!-- --> <? <a = " > </ & x'.split()
HTML_FRAGMENTS += [
    " ",
    "<p/>",
    "<script>",
    "<div class>",
    "<span class=ad>",
    "&#" + "9" * 5000,
    "&#xD800;",
]
LAYOUTS = {
    "semantic": f"""<header><h1>{{short}}</h1><nav>{MENU}</nav></header>
        <div id=cookieNotice><p>{{long}}</div><main><article><header><h1>{{title}}</h1></header>
        <p>{{first}}<div class="ad-slot"><p>{{long}}</p></div><h2>{{heading}}</h2>
        <ul><li>{{second}}</ul></article><section class=comments><article><p>{{long}}</article>
        <form><p>{{short}}</form></section></main><aside><p>{{long}}</aside>
        <footer>{{short}}</footer>""",
    "classes": f"""<body class="sidebar-left"><div class=topMenu>{MENU}</div>
        <div class="post has-comments"><h2>{{title}}</h2><blockquote>{{first}}</blockquote>
        <table><tr><td>{{heading}}<td>{{second}}</table><p class=sponsored>{{long}}</div>
        <div id=sidebar><p>{{long}}</div><div class=x17>{{short}}</div>""",
    "wrapped in a form": f"""<form><div class=nav>{MENU}</div><div id=story><h1>{{title}}</h1>
        {{first}}<br><br>{{heading}}<pre>{{second}}</pre></div><footer>{{long}}</footer></form>""",
    "only furniture marked": f"""<nav>{MENU}</nav><div><h1>{{title}}</h1><p>{{first}}
        <h3>{{heading}}</h3><p>{{second}}</div><div id=comments><p>{{long}}<p>{{long}}</div>""",
    "unmarked": f"""<div>{MENU}</div><div><h1>{{title}}</h1><p>{{first}}<p>{{heading}}
        <p>{{second}}</div><div>&copy; {{short}}</div>""",
}


@pytest.fixture(scope="module")
def labeller(spark) -> lstm.Network:
    return train_labeller(spark.read.parquet(f"{get_data_dir('sf0.01')}/pages.parquet"))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>a<b>b</b> &amp;&#x263A;&nbsp;\n c<br>d<p><i>e</p>f",
            ["ab &☺ c d", "e", "f"],
        ),
        (
            "<title>t</title>a<script>x='</p>'</script><!-- c -->b<style>p{}</style>",
            ["ab"],
        ),
        ("</div>a</p>b<svg><title>x</title><g/></svg>c 1 < 2", ["a", "bc 1 < 2"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
        ("", []),
    ],
    ids=["inline", "unrendered", "stray", "deep", "empty"],
)
def test_parse_blocks_returns_normalized_text(page, texts):
    assert [block.text for block in parse_blocks(page)] == texts


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30))
def test_parse_blocks_handles_malformed_html(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in parse_blocks("".join(fragments))
    )


def test_unclosed_boilerplate_element_ends_at_next_sibling():
    blocks = parse_blocks(
        "<p class=ad>a<p>b <span class=ad>c</span> d<ul><li class=ad>e<li>f"
    )
    assert [block.text for block in blocks if block.path.furniture] == ["a", "c", "e"]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = lstm.Network(*(w.astype(float) for w in lstm.Network.initial(5, 3, rng)))
    features = rng.normal(size=(9, 5))
    lengths = np.array([4, 1, 4])
    labels = np.arange(9) % 2

    def compute_loss() -> float:
        return np.logaddexp(
            0, lstm.logits(network, features, lengths) * (1 - 2 * labels)
        ).mean()

    for weights, gradient in zip(
        network, lstm.compute_gradients(network, features, lengths, labels)
    ):
        delta = rng.normal(0, 1e-7, weights.shape)
        before = compute_loss()
        weights += delta
        assert compute_loss() - before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=1e-15
        )


def test_logits_use_bidirectional_context_from_same_page_only():
    rng = np.random.default_rng(1)
    network = lstm.Network.initial(5, 3, rng)
    lengths = np.array([5, 2])
    features = rng.normal(size=(7, 5))
    before = lstm.logits(network, features, lengths)
    for changed_index in (0, 4):
        after = lstm.logits(
            network, features + (np.arange(7) == changed_index)[:, None], lengths
        )
        assert list(after != before) == [True] * 5 + [False] * 2


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(labeller, layout):
    rng = random.Random(2)
    word_counts = {"title": 6, "first": 70, "heading": 4, "second": 30}
    articles = [
        {name: random_prose(rng, count) for name, count in word_counts.items()}
        for _ in range(30)
    ]
    pages = [
        LAYOUTS[layout].format(
            **article, short=random_prose(rng, 2), long=random_prose(rng, 60)
        )
        for article in articles
    ]
    expected = [" ".join(" ".join(article.values()).split()) for article in articles]
    assert extract_texts(labeller, pages) == expected


def test_handles_null_empty_and_very_long_pages(spark, labeller):
    long_page = (
        "<nav>x</nav><article>"
        + "<p>Some words of it.</p>" * 10_000
        + "</article><footer>y"
    )
    rows = [(1, None), (2, ""), (3, "<p></p>"), (None, long_page), (None, long_page)]
    pages = with_conflicting_columns(frame(spark, rows, PAGE_SCHEMA), "text")
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        *[(None, " ".join(["Some words of it."] * 10_000))] * 2,
    ]
    assert to_multiset(
        pages.select("page_id", extract_main_text(labeller))
    ) == to_multiset(expected)


def test_learns_to_extract_article_surrounded_by_long_boilerplate(spark):
    rng = random.Random(3)
    menu = "<li><a href='/'>Home</a>" * 60
    footer = "<p>Small print." * 60
    articles = [" ".join(random_prose(rng, 40).split()) for _ in range(20)]
    pages = [
        f"<ul>{menu}</ul><article><p>{text}</article><div>{footer}</div>"
        for text in articles
    ]
    labeller = train_labeller(frame(spark, enumerate(pages), PAGE_SCHEMA))
    assert extract_texts(labeller, pages) == articles


def test_training_covers_every_block_of_long_page(spark, monkeypatch):
    seen_features = []
    original_fn = html_extraction._varied

    def record_window(window, *args):
        seen_features.extend(map(bytes, window))
        return original_fn(window, *args)

    monkeypatch.setattr(html_extraction, "_varied", record_window)
    rng = random.Random(4)
    page = "<article><p>Story.</article>" + "".join(
        f"<p>{random_prose(rng, 9)}" for _ in range(2000)
    )
    train_labeller(frame(spark, [(1, page)], PAGE_SCHEMA), steps=1)
    assert set(seen_features) == set(
        map(bytes, html_extraction.vectorize_blocks(parse_blocks(page)))
    )


def test_empty_input_returns_no_rows(spark):
    pages = frame(spark, [], PAGE_SCHEMA)
    assert pages.select(extract_main_text(train_labeller(pages))).isEmpty()


def test_page_texts_query_extracts_all_articles_including_unseen_pages(spark):
    def build_expected_row(row: dict) -> tuple:
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return row["page_id"], row["url"], text, len(text)

    data_dir = get_data_dir("sf0.1")
    assert to_multiset(queries.page_texts(spark, data_dir)) == to_multiset(
        map(build_expected_row, read_table_rows(data_dir, "pages"))
    )
