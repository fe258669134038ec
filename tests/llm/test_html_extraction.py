"""HTML extraction tests. The pages defined here are synthetic, with hand-written layouts not used in training."""

from itertools import product

import numpy as np
import pytest

from fleetlake.llm.html_extraction import (
    extract_main_text,
    fit_extraction_model,
    predict_main_texts,
    train_extraction_model,
)
from fleetlake.llm.html_tree import Forest
from fleetlake.llm.page_layouts import generate_synthetic_pages
from fleetlake.llm.tree_model import TreeModel, ForestTopology
from tests.llm.corpus import (
    assert_same_tuples,
    generate_text,
    table,
    collect_tuples,
    with_conflicting_columns,
)

A, B, C, ASIDE = (
    generate_text(seed, length) for seed, length in enumerate((60, 35, 45, 25))
)
COMMENT_TEXT = generate_text("rant", 300)
NAV_LINKS_HTML = (
    '<a href="/">Home</a> <a href="/news">News</a> <a href="/about">About us</a>'
)
BODY = f"<p>{A}</p><p>Short.</p><p>{B}</p>"
STORY = f"Title\n{A}\nShort.\n{B}"

PAGE_LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header>"
        f"<div class='cookie-banner'><p>{ASIDE}</p></div><main><article>"
        f"<header><h1>Title</h1></header>{BODY}</article><section id=comments>"
        f"<h2>Comments</h2><article><p>{COMMENT_TEXT}</article>"
        f"</section></main><aside><p>{ASIDE}</p></aside><footer><p>{ASIDE}</p></footer>",
        STORY,
    ),
    "class names": (
        f'<div id="topNav">{NAV_LINKS_HTML}</div><div class="page has-sidebar">'
        '<div class="post"><h1>Title</h1><div class="postBody">'
        f'{BODY}</div></div><div class="sidebar"><p>{ASIDE}</div>'
        f'<div class="comments"><div class="comment"><p>{COMMENT_TEXT}</div>'
        f'</div></div><div class="footer">{ASIDE}</div>',
        STORY,
    ),
    "no hints": (
        f"<div><div>{NAV_LINKS_HTML}</div><div><div><h1>Title</h1>{BODY}</div><div>"
        f"<h3>More</h3><p>{ASIDE}</p>{NAV_LINKS_HTML}</div></div>"
        "<div>Made in 2025</div></div>",
        STORY,
    ),
    "table layout": (
        f"<table><tr><td colspan=2>{NAV_LINKS_HTML}<tr><td><ul><li>{NAV_LINKS_HTML}</ul><td>"
        f"<h1>Title</h1>{BODY}<tr><td>&copy; Site</table>",
        STORY,
    ),
    "all inside a form": (
        f"<form><div class=menu>{NAV_LINKS_HTML}</div><div id=content><h1>Title</h1>{BODY}</div></form>",
        STORY,
    ),
    "flat": (
        f"<nav>{NAV_LINKS_HTML}</nav><h1>Title</h1>{BODY}<footer>{ASIDE}</footer>",
        STORY,
    ),
    "intrusions": (
        f"<article><h1>Title</h1><p>{A}</p><div class='ad-slot'><p>{ASIDE}</p></div>"
        f"<p>Short.</p><aside><p>{C}</p></aside>"
        f"<form><p>{ASIDE}<input></form><p>{B}</p><div>{NAV_LINKS_HTML}</div><div class=comments><p>{COMMENT_TEXT}</div></article>",
        STORY,
    ),
    "rich article": (
        f"<nav>{NAV_LINKS_HTML}</nav><article><h1>Title</h1><section><h2>One</h2><p>{A}<ul>"
        "<li>first<li>second <a href=/>link</a> of "
        f"two</ul></section><section><h2>Two</h2><blockquote><p>{B}</blockquote>"
        "<table><tr><td>x<td>y</table></section>",
        f"Title\nOne\n{A}\nfirst\nsecond link of two\nTwo\n{B}\nx\ny",
    ),
    "wrapped paragraphs": (
        f"<div>{NAV_LINKS_HTML}</div><div><h1>Title</h1><div><p>{A}</p></div><div><p>{B}</p></div><div><p>{C}</p></div></div>",
        f"Title\n{A}\n{B}\n{C}",
    ),
    "unmarked comments": (
        f"<div>{NAV_LINKS_HTML}</div><article><h1>Title</h1>{BODY}</article><div><div>"
        f"<p>{COMMENT_TEXT}</p></div><div><p>{C}</p></div></div>",
        STORY,
    ),
    "tiny article": (
        f"<nav>{NAV_LINKS_HTML}</nav><div class=ad>{ASIDE}</div><article><h1>Hi</h1><p>Bye</article><footer>{ASIDE}</footer>",
        "Hi\nBye",
    ),
    "no article": (
        f"<nav>{NAV_LINKS_HTML}</nav><div class=ad>{ASIDE}</div><article></article><footer>{ASIDE}</footer>",
        "",
    ),
    "plain text": (A, A),
}


@pytest.fixture(scope="module")
def model():
    return fit_extraction_model(generate_synthetic_pages())


def test_message_passing_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    model = TreeModel(rng.normal(size=(5, 3)), rng.normal(size=(3, 3)))
    features = rng.integers(0, 5, (2, 7))
    nodes = np.arange(7)
    children = np.flatnonzero(parents >= 0)
    marginals = np.zeros((7, 3))
    pair_weights = np.zeros((3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edge_states = states[parents[children]], states[children]
        weight = np.exp(
            model.by_feature[features, states].sum() + model.by_edge[edge_states].sum()
        )
        marginals[nodes, states] += weight
        np.add.at(pair_weights, edge_states, weight)
    beliefs, pair_counts = model.marginals(ForestTopology(parents, depths), features)
    assert beliefs == pytest.approx(marginals / marginals[0].sum())
    assert pair_counts == pytest.approx(pair_weights / marginals[0].sum())


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<P>a &amp;lt; b&nbsp;&#x41;\n\t<b>c</b>d<p>e<br>f",
            ["a &lt; b A cd", "e", "f"],
        ),
        (
            "<title>t</title><script>x='</p><!--'</script><style>p{}</style>a<!-- <p>b --> c",
            ["a c"],
        ),
        ("<p title='a > b' data-x=it's>1 < 2 <3</p><div", ["1 < 2 <3"]),
        (
            "<div hidden><p>a</div><p style='display: none'>b</p>c<span aria-hidden=true>d</span><button>e</button>",
            ["c"],
        ),
        (
            "<svg><title>a</title><text>b</text></svg></div></b><ul><li>c<li>d</ul>",
            ["c", "d"],
        ),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", ["�A"]),
    ],
)
def test_parses_visible_text_from_malformed_html(html, blocks):
    forest = Forest()
    forest.add_page(html)
    assert list(filter(None, forest.texts)) == blocks


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_extracts_article_from_unseen_layouts(model, layout):
    html, expected = PAGE_LAYOUTS[layout]
    assert predict_main_texts([html], model) == [expected]


def test_model_trained_on_dataframe_extracts_held_out_pages(spark):
    labelled_df = table(
        spark,
        [*generate_synthetic_pages(300, seed=1), (None, None)],
        "html string, main_text string",
    )
    html_pages, expected = zip(*generate_synthetic_pages(300, seed=2))
    predicted = predict_main_texts(
        html_pages, train_extraction_model(labelled_df, max_pages=250)
    )
    predicted_lines, expected_lines = (
        {line for text in texts for line in text.split("\n")}
        for texts in (predicted, expected)
    )
    assert len(predicted_lines & expected_lines) > 0.97 * len(
        predicted_lines | expected_lines
    )


def test_edge_case_and_very_large_pages(spark, model):
    expected_by_html = {
        None: "",
        "": "",
        "<": "<",
        f"<article>{f'<p>{A}' * 5000}</article>": "\n".join([A] * 5000),
        f"{'<div>' * 3000}<h1>Title</h1>{BODY}": STORY,
        f"<p>{A}</p>{'<a ' * 50_000}": A,
    }
    pages_df = with_conflicting_columns(
        table(
            spark,
            [(None, html) for html in expected_by_html] * 2,
            "page_id long, html string",
        ),
        "text",
    )
    assert_same_tuples(
        collect_tuples(extract_main_text(pages_df, model), "text", "html"),
        [(text, html) for html, text in expected_by_html.items()] * 2,
    )
    assert collect_tuples(extract_main_text(pages_df.limit(0), model)) == []
