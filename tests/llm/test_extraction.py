"""Tests for main-text extraction. All HTML pages are synthetic."""

import math
from itertools import product
from random import Random

import numpy as np
import pytest

from tallyhouse.llm.extraction import extract_main_text, fit_extractor
from tallyhouse.llm.page_trees import PageTrees
from tallyhouse.llm.tree_model import Forest, edge_marginals
from tests.llm.corpora import generate_text
from tests.support import frame

LABELLED_SCHEMA = "html string, main_text string"


def page(seed: int) -> tuple[str, str]:
    random = Random(seed)

    def make_sentences(max_count: int) -> list[str]:
        lengths = random.choices([1, 3, 20, 90], k=random.randint(1, max_count))
        return [
            f"{generate_text(random.getrandbits(32), n_words)}." for n_words in lengths
        ]

    def render_paragraphs(texts: list[str]) -> str:
        return "".join(f"<p>{text}{random.choice(['</p>', ''])}" for text in texts)

    title = generate_text(seed, 4)
    blocks = make_sentences(6)
    tag, css_class = random.choice([("article", ""), ("div", "story")])
    advert = (
        f"<div class='ad'>{render_paragraphs(make_sentences(1))}</div>"
        * random.randrange(2)
    )
    html = (
        f"<title>{title}</title><nav><ul>{'<li><a href=/>Home</a>' * random.randint(1, 5)}</nav>"
        f"<{tag} class='{css_class}'><h1>{title}</h1>{advert}{render_paragraphs(blocks)}</{tag}>"
        f"<div id=comments>{render_paragraphs(make_sentences(8))}</div><footer>{make_sentences(1)[0]}</footer>"
    )
    return html, "\n".join([title, *blocks])


@pytest.fixture(scope="module")
def weights(spark) -> np.ndarray:
    rows = [*map(page, range(80)), (None, "x"), ("<p>x", None), ("", "")]
    return fit_extractor(frame(spark, LABELLED_SCHEMA, rows), sample_size=70)


def test_edge_marginals_match_brute_force():
    random = np.random.default_rng(2)
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    features = random.normal(size=(7, 4))
    weights = random.normal(size=(3, 3, 4))
    expected = np.zeros((3, 3, 7))
    nodes = np.arange(7)
    for states in product(range(3), repeat=7):
        parent_states = np.array([*states, 1])[parents]
        expected[parent_states, states, nodes] += math.exp(
            (weights[parent_states, states] * features).sum()
        )
    total = expected[:, :, 0].sum()
    actual, log_normaliser = edge_marginals(
        Forest(features, parents, depths), weights, above_roots=1
    )
    assert actual == pytest.approx(
        expected / total
    ) and log_normaliser == pytest.approx(math.log(total))


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>un<b>believ</b>able<br>yes<p> a\n\tb </p>c",
            ["unbelievable yes", "a b", "c"],
        ),
        ("&lt;b&gt; &amp;amp; &#233;&#xE9; &copy 1 < 2", ["<b> &amp; éé © 1 < 2"]),
        ('a<script>x="</p>"</script><style>p{}</style><!-- <p>no -->b', ["ab"]),
        (
            "<div hidden><div>no</div>no</div><i style='display: none'><i>n</i>o</i>yes",
            ["yes"],
        ),
        (
            "</div><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
            list("abcde"),
        ),
        ("<select><option>no</select><svg/><button>no</button>yes<![odd]>", ["yes"]),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"]),
        (
            "a<i class=ad>b</i><pre>x <i class=comment># y</i></pre>",
            ["a", "b", "x # y"],
        ),
    ],
    ids="inline references scripts hidden unclosed controls numbers hints".split(),
)
def test_parses_html_into_visible_text_blocks(html, blocks):
    assert list(filter(None, PageTrees([html]).texts)) == blocks


def test_extracts_main_text_from_unseen_pages(spark, weights):
    rows = extract_main_text(
        frame(spark, LABELLED_SCHEMA, map(page, range(100, 200))), weights
    ).collect()
    assert sum(row.text == row.main_text.replace("\n", " ") for row in rows) >= 98


def test_preserves_rows_for_edge_case_pages(spark, weights):
    paragraphs = [f"{generate_text(seed, 20)}." for seed in range(5000)]
    render_page = (
        "<nav><a href=/>Home</a></nav><article><h1>Title</h1>{}</article>".format
    )
    cases = [
        *[(None, "")] * 2,
        ("", ""),
        ("<script>never closed", ""),
        (render_page("<p>" + "<p>".join(paragraphs)), " ".join(["Title", *paragraphs])),
        ("<div>" * 3000, ""),
    ]
    rows = [(html, expected, "clash") for html, expected in cases]
    pages_df = frame(spark, "html string, expected string, text string", rows)
    actual = extract_main_text(pages_df.coalesce(1), weights).collect()
    assert [row.text for row in actual] == [expected for _, expected in cases]
    assert extract_main_text(pages_df.limit(0), weights).collect() == []


def test_fit_extractor_raises_on_empty_training_set(spark):
    with pytest.raises(ValueError, match="no labelled pages"):
        fit_extractor(frame(spark, LABELLED_SCHEMA, []))
