"""All pages in this module are synthetic test data, and none appear in the training set."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, get_query_plan, read_rows
from tests.llm.corpus import make_df, make_random_text
from vaxlake.llm import lstm, queries
from vaxlake.llm.html_blocks import (
    MARKER_BITS,
    extract_block_features,
    parse_leaf_blocks,
)
from vaxlake.llm.main_text import (
    extract_main_text,
    fit_block_labeller,
    extract_main_text_batch,
)
from vaxlake.llm.page_layouts import generate_synthetic_pages

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "html": pa.string(), "text": pa.string()}
)

HTML_FRAGMENTS = [
    *"<>/=\"' &;#!-x\x00\xa0",
    "<p>",
    "</p>",
    "<a ",
    "<script>",
    "&#0",
    "&#1;",
]
ARTICLE = [
    "A Title Here",
    make_random_text(1, 40) + ".",
    "Short.",
    "Next part",
    make_random_text(2, 70) + ".",
]
BODY = "<h1>{}</h1><p>{}</p><p>{}</p><h2>{}</h2><p>{}</p>".format(*ARTICLE)
OTHER_TEXT = make_random_text(3, 35) + "."
LINKS = "<ul><li><a href=/a>Home</a><li><a href='/b?x>1'>World</a><li><a href=/c>Sport</a></ul>"
LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1><nav>{LINKS}</nav></header><main><article>{BODY}
        </article><section id="comments"><h2>3 comments</h2><article><p>{OTHER_TEXT}</p></article>
        </section></main><aside><p>{OTHER_TEXT}</p></aside><footer><p>{OTHER_TEXT}</p></footer>""",
    "named": f"""<body class="single has-sidebar"><div id="cookieBanner"><p>{OTHER_TEXT}</p><button>OK
        </button></div><div class="top-menu">{LINKS}</div><div id="content">
        <div class="post tag-ad">{BODY}</div>
        <div class="comment-list"><div class="comment-body"><p>{OTHER_TEXT}</p></div></div>
        </div><div id="sidebar"><h3>About</h3><p>{OTHER_TEXT}</p></div>
        <div class="footer">{OTHER_TEXT}</div>""",
    "roles": f"""<div role="banner">{OTHER_TEXT}</div><div role="navigation">{LINKS}</div>
        <div role="main">{BODY}</div><div role="contentinfo"><p>{OTHER_TEXT}</p></div>""",
    "interrupted": f"""<article><header><h1>{ARTICLE[0]}</h1></header><p>{ARTICLE[1]}
        <div class="ad-slot"><p>{OTHER_TEXT}</div>
        <p>{ARTICLE[2]}<form><p>{OTHER_TEXT}</p><label>Mail</label></form><h2>{ARTICLE[3]}</h2>
        <aside>{OTHER_TEXT}</aside><p>{ARTICLE[4]}<div class="share">{LINKS}</div>
        <footer>Filed</footer></article>""",
    "bare": f"<div>{LINKS}</div><div>{BODY}</div><div>{LINKS}</div>",
    "table": f"""<table><tr><td>{LINKS}<td>{BODY}
        <tr><td><a href=x>Terms</a> | <a href=y>Help</a></table>""",
    "opaque": f"""<div class="x1"><p>{OTHER_TEXT}</p></div><div class="x2">{LINKS}</div>
        <div class="x3">{BODY}</div><div class="x4"><h3>Readers say</h3><div><p>{OTHER_TEXT}</p></div>
        <div><p>{OTHER_TEXT}</p></div></div><div class="x5">{OTHER_TEXT}</div>""",
    "wrapped": f"""<form><div id="main"><nav>{LINKS}</nav><div class="story">{BODY}</div>
        <div class="promo">{OTHER_TEXT}</div></div></form>""",
    "fragment": BODY,
}


@pytest.fixture(scope="module")
def labeller(spark, small_dir):
    return fit_block_labeller(queries.read_corpus_table(spark, small_dir, "pages"))


def test_parser_decodes_entities_and_skips_hidden_text():
    page = """<!DOCTYPE html><title>no</title><style>p{}</style><SCRIPT>"</p>"</script >
        <!-- <p>no -->
        <p title="a>b">un<b>bro</b>ken &amp;amp; &#x1F600;&nbsp;\n1 < 2<br>more<p> <p>&lt;i&gt;
        <svg/>shown</div><textarea><p>no</textarea><li>last<script>never closed"""
    texts = [block.text for block in parse_leaf_blocks(page)]
    assert texts == ["unbroken &amp; 😀 1 < 2 more", "<i> shown", "last"]


def test_unclosed_elements_do_not_leak_markers_to_later_blocks():
    blocks = parse_leaf_blocks(
        '<p class="ad"><b>buy<p>read<ul><li class="ad">buy<li>read</ul>'
    )
    assert [bool(block.path & MARKER_BITS["advert"]) for block in blocks] == [
        True,
        False,
        True,
        False,
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_blocks_with_finite_features(fragments):
    blocks = parse_leaf_blocks("".join(fragments))
    assert all(block.text and block.text == block.text.strip() for block in blocks)
    assert np.isfinite(extract_block_features([blocks])).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {k: v.astype(float) for k, v in lstm.init_weights(5, 4, 3, rng).items()}
    features = rng.normal(size=(9, 5))
    lengths = np.array([2, 0, 6, 1])
    labels = rng.integers(0, 2, 9)

    def compute_loss(name, delta):
        logits = lstm.predict_logits(
            weights | {name: weights[name] + delta}, features, lengths
        )
        sample_weights = np.repeat(lengths, lengths) ** -0.5
        return np.average(
            np.logaddexp(0, logits) - labels * logits, weights=sample_weights
        )

    for name, gradient in lstm.compute_gradients(
        weights, features, lengths, labels
    ).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_accuracy_on_held_out_layouts_and_words(labeller):
    pages, labels = zip(
        *generate_synthetic_pages([make_random_text(9, 3000)], 300, seed=99)
    )
    lengths = np.array([len(page) for page in pages])
    predictions = (
        lstm.predict_logits(labeller, extract_block_features(pages), lengths) > 0
    )
    assert (predictions == np.concatenate(labels)).mean() > 0.985


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_hand_written_layouts(labeller, layout):
    assert extract_main_text_batch([LAYOUTS[layout]], labeller) == [
        "\n\n".join(ARTICLE)
    ]


def test_block_label_depends_on_page_context(labeller):
    block = f"<div><p>{OTHER_TEXT}</p></div>"
    article = f"<article>{BODY}</article>"
    texts = extract_main_text_batch([block, block + article, article + block], labeller)
    assert texts == [OTHER_TEXT, *["\n\n".join(ARTICLE)] * 2]


def test_query_extracts_each_article_without_a_shuffle(spark, medium_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", b)).split()
            for b in inner_html.split("<p>")
        )
        return "\n\n".join(" ".join(words) for words in blocks if words)

    pages = [
        (p["page_id"], p["url"], extract_article(p["html"]))
        for p in read_rows(medium_dir, "pages")
    ]
    result = queries.main_texts(spark, medium_dir)
    assert_same_rows(result, [(*page, len(page[2])) for page in pages])
    assert "Exchange" not in get_query_plan(result)


def test_edge_case_and_very_long_pages(spark, labeller):
    paragraphs = [make_random_text(i, 1 + i % 30) for i in range(5000)]
    cases = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><footer>{OTHER_TEXT}</footer>": "",
        "<div>" * 20_000 + f"<article>{BODY}": "\n\n".join(ARTICLE),
        f"<article><p>{'<p>'.join(paragraphs)}</article><footer>{OTHER_TEXT}": "\n\n".join(
            paragraphs
        ),
    }
    rows = [(None, page, "replaced") for page in cases] * 2
    result = extract_main_text(
        make_df(spark, rows, PAGE_SCHEMA, clashing=True), labeller
    )
    assert_same_rows(result.select("html", "text"), [*cases.items()] * 2)


def test_learns_site_specific_layout_from_labelled_pages(spark):
    def make_page_row(i):
        text = make_random_text(i, 30)
        return (
            i,
            f"<aside><blockquote>{text}</blockquote></aside><nav>{LINKS}</nav>",
            text,
        )

    site_labeller = fit_block_labeller(
        make_df(spark, map(make_page_row, range(100)), PAGE_SCHEMA), "text", layouts=100
    )
    assert extract_main_text_batch([make_page_row(500)[1]], site_labeller) == [
        make_random_text(500, 30)
    ]


def test_empty_table(spark):
    pages = make_df(spark, [], PAGE_SCHEMA)
    assert (
        extract_main_text(pages, fit_block_labeller(pages, layouts=20)).collect() == []
    )
