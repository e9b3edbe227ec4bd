"""Tests for DOM leaf blocks, the linear-chain CRF and main text extraction. All pages are synthetic."""

import itertools
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.llm.chain_crf import FeatureSequence, CrfObjective, fit_crf
from cartcast.llm.dom_blocks import Dom
from cartcast.llm.main_text import (
    label_blocks,
    fit_extractor,
    label_by_markup,
    extract_main_text,
    with_main_text,
)
from cartcast.llm.page_layouts import generate_synthetic_page
from tests.builders import make_df, collect_rows
from tests.llm.corpus import prose, with_conflicting_columns, words

PAGES_SCHEMA = "page_id long, url string, html string"
ONE, TWO, THREE, CHAT = (prose("south", 40, n).replace("\n", " ") for n in range(4))
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in ["Home", "World", "Sport"]
)


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<P>a <B>b</b>c<p>d<br>e<br> <br>f<hr>g", ["a bc", "d e", "f", "g"]),
        ("<div>a<p>b</p>c</div></div></span>d", ["a", "b", "c", "d"]),
        ("<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e", [*"abcde"]),
        ("a&amp;lt;b&nbsp;\n\t&#x41;&copy 1 < 2 &<b>amp;", ["a&lt;b A© 1 < 2 &amp;"]),
        (f"&#{'9' * 5_000}; &#{'0' * 5_000}65; &#xD800;", ["\ufffd A \ufffd"]),
        (
            '<script>"</p><p>x"</SCRIPT ><style>p{}</style>a<!-- <p>x -->b<!-->c',
            ["abc"],
        ),
        (
            '<script src="x"/><svg/><svg><title/><text>x</text></svg><p title="1>2">a',
            ["a"],
        ),
        ('<p hidden>x<p style="display: none">x<p>a<select><option>x</select>', ["a"]),
        (
            "<template><p>x</template>a<noscript><p>x</noscript><p>b<!-- open",
            ["a", "b"],
        ),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000, ["deep"]),
    ],
    ids=range(10),
)
def test_parses_html_into_leaf_blocks(html, expected):
    assert [block.text for block in Dom.parse(html).blocks] == expected


def random_examples(seed):
    rng = random.Random(seed)
    return [
        (
            FeatureSequence(
                [rng.sample("abcd", 2) for _ in range(size)],
                rng.choices(range(2), k=size),
            ),
            rng.choices([False, True], k=size),
        )
        for size in (1, 2, 5, 7)
    ]


def reference_score(model, sequence, labels):
    steps = zip(*sequence, [False, *labels], labels)
    return sum(
        model.transitions[edge][prev_label][label]
        + label * sum(map(model.weights.get, features))
        for features, edge, prev_label, label in steps
    )


@pytest.mark.parametrize("seed", range(4))
def test_crf_loss_gradient_and_viterbi_match_brute_force(seed):
    examples = random_examples(seed)
    objective = CrfObjective(examples, 2, penalty=0.5)
    weights = np.random.default_rng(seed).normal(size=objective.size)
    model = objective.model(weights)
    expected_loss = 0.25 * weights @ weights
    for sequence, labels in examples:
        all_labellings = itertools.product([False, True], repeat=len(labels))
        scores = {
            labelling: reference_score(model, sequence, labelling)
            for labelling in all_labellings
        }
        expected_loss += (
            math.log(sum(map(math.exp, scores.values()))) - scores[tuple(labels)]
        )
        assert tuple(model.decode(sequence)) == max(scores, key=scores.get)
    loss, gradient = objective(weights)
    numerical_gradient = [
        (objective(weights + 1e-6 * unit)[0] - loss) / 1e-6
        for unit in np.eye(len(weights))
    ]
    assert loss == pytest.approx(expected_loss) and gradient == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_crf_labels_ambiguous_position_from_its_neighbours():
    sequences = [
        FeatureSequence([[feature], ["unsure"], [feature]], [0, 1, 1])
        for feature in ("prose", "links")
    ]
    model = fit_crf(20 * [(sequences[0], 3 * [True]), (sequences[1], 3 * [False])], 2)
    assert list(map(model.decode, sequences)) == [3 * [True], 3 * [False]]


def test_title_repeated_in_menu_is_labelled_only_in_article():
    dom = Dom.parse(f"<li>Title<li>Other<h1>Title</h1><p>{ONE}<p>end")
    assert label_blocks(dom, f"Title\n {ONE}\nabsent") == [
        False,
        False,
        True,
        True,
        False,
    ]


@pytest.fixture(scope="module")
def model(spark):
    pages = [
        (n, None, f"<article><p>{prose('north', 90, n)}</article>") for n in range(20)
    ]
    edge_cases = [
        (None, None, None),
        (30, "u", ""),
        pages[0],
        (31, "u", "<p>no article"),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, pages + edge_cases, PAGES_SCHEMA), "text key"
    )
    return fit_extractor(label_by_markup(pages_df))


LAYOUTS = {
    "tags": f"""<header><h1>Daily</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header><main><article><header>
        <h1>Title</h1></header><p>{ONE}<aside><p>{CHAT}</aside><p>Yes.<div class="ad-slot">{CHAT}
        </div><p>{TWO}<footer>Filed under things.</footer></article><section id="comments">
        {f"<article><p>{CHAT}</article>" * 9}<form><label>Name</label></form></section></main>
        <footer><p>{CHAT}</footer>""",
    "names": f"""<div id="cookieBanner">{CHAT}</div><div class="content-sidebar-wrap">
        <div class="post has-comments"><h1>Title</h1><p>{ONE}<p>Yes.<p>{TWO}</div>
        <div class="sidebar"><h3>About</h3><p>{CHAT}</div></div><div id="footer">{CHAT}</div>""",
    "bare": f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div><h1>Title</h1><p>{ONE}<p>Yes.<p>{TWO}</div>
        <div><ul>{NAV_LINKS_HTML}</ul></div><div>&copy; Daily</div>""",
    "in a form": f"""<form><table><tr><td><ul>{NAV_LINKS_HTML}</ul><td><h1>Title</h1><p>{ONE}<p>Yes.
        <p>{TWO}</table></form>""",
    "line breaks": f"<ul>{NAV_LINKS_HTML}</ul><div>Title<br><br>{ONE}<br><br>Yes.<br><br>{TWO}</div>",
    "comments within": f"""<article><h1>Title</h1><p>{ONE}<p>Yes.<section class="comments">
        <h2>Replies</h2><p>{CHAT}</section><p>{TWO}</article>""",
    "unmarked column": f"""<div class="main"><div><h1>Title</h1><p>{ONE}<p>Yes.<p>{TWO}</div>
        <div><ul>{NAV_LINKS_HTML}</ul><p>{CHAT[:80]}</div></div>""",
    "alone": f"<h1>Title</h1><p>{ONE}<p>Yes.<p>{TWO}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(model, layout):
    assert extract_main_text(LAYOUTS[layout], model).split("\n") == [
        "Title",
        ONE,
        "Yes.",
        TWO,
    ]


@pytest.mark.parametrize(
    "html", ["Hello", "<p>Hello", f"<nav>{NAV_LINKS_HTML}</nav><p>Hello<footer>Bye"]
)
def test_extracts_main_text_of_one_short_line(model, html):
    assert extract_main_text(html, model) == "Hello"


def test_generalizes_to_held_out_layouts_in_another_language(model):
    is_correct = []
    for seed in range(200):
        html, text = generate_synthetic_page(
            words("east", 500, seed), f"held out {seed}"
        )
        dom = Dom.parse(html)
        expected, predicted = (
            label_blocks(dom, lines) for lines in (text, extract_main_text(html, model))
        )
        is_correct += [a == b for a, b in zip(expected, predicted)]
    assert np.mean(is_correct) > 0.97


HTML_FRAGMENTS = [*"< > </ <p> </p> <b> </b> </a> <li> <svg> x &".split(), "<a href>"]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_output_is_subsequence_of_blocks_for_any_markup(model, fragments):
    blocks = iter(block.text for block in Dom.parse("".join(fragments)).blocks)
    assert all(
        line in blocks
        for line in extract_main_text("".join(fragments), model).splitlines()
    )


def test_handles_edge_case_rows(spark, model):
    long_html = f"<nav>{NAV_LINKS_HTML}</nav><article>{f'<p>{THREE}' * 10_000}"
    rows = [(1, None, None), (None, "u", ""), (3, "u", "<nav>"), (4, "u", long_html)]
    rows += 2 * [(5, "u", LAYOUTS["alone"])]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, PAGES_SCHEMA), "text computed"
    )
    expected_texts = [
        "",
        "",
        "",
        "\n".join(10_000 * [THREE]),
        *2 * [f"Title\n{ONE}\nYes.\n{TWO}"],
    ]
    assert collect_rows(with_main_text(pages_df, model), "computed", "text") == [
        ("mine", x) for x in expected_texts
    ]


def test_handles_empty_input(spark):
    pages_df = make_df(spark, [], PAGES_SCHEMA)
    model = fit_extractor(label_by_markup(pages_df))
    assert with_main_text(pages_df, model).isEmpty() and not extract_main_text(
        LAYOUTS["alone"], model
    )
