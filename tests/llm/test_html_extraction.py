"""Test main-text extraction on layouts not seen during training. The pages are synthetic."""

import html
import random
import re
from itertools import compress, pairwise, product

import pytest

from eventimpact.llm.corpus import read_table
from eventimpact.llm.crf import TRANSITION_PREFIX, ChainCrf, fit_crf
from eventimpact.llm.html_extraction import (
    extract_main_text,
    generate_pseudo_labelled_pages,
    train_extractor,
)
from eventimpact.llm.page_layouts import RandomLayout
from tests.llm.sites import SITE_TEMPLATES, render_page
from tests.llm.texts import collect_by_id, generate_random_texts

PROSE = "The council met on Tuesday and agreed, after a long debate, to repair the old bridge before the winter."
COMMENT_TEXT = "I have lived here for thirty years and I do not believe that they will ever get around to doing it at all."
LINKS = '<a href="/">Home</a> <a href="/news">News</a> <a href="/sport">Sport</a>'

PAGES = {
    f"""<header><h1>The Daily Example</h1>{LINKS}</header><div id="cookie-banner">{COMMENT_TEXT}</div>
    <main><article><h1>Bridge &amp; road</h1><p>{PROSE}<aside><p>{COMMENT_TEXT}</p></aside><h2>Costs</h2>
    <ul><li>Steel<li>Paint</ul><div class="ad-slot">Buy now</div>
    <p>It is <b>un</b>fair,\n said <a href=x>one</a>.</article>
    <section class="comments"><article><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p></article></section></main>
    <form><label>Mail</label><button>Send</button></form><footer>{COMMENT_TEXT}</footer>""": (
        f"Bridge & road {PROSE} Costs Steel Paint It is unfair, said one."
    ),
    f"""<body class="has-sidebar"><form id="page"><div class="topMenu">{LINKS}</div>
    <div class="post-body"><h1>Bridge</h1>
    <p>{PROSE}</p><p>{PROSE}</p><p hidden>Secret</p><table><tr><td>1<td>2</table></div>
    <div class="sidebar"><p>{COMMENT_TEXT}</p></div></form>""": f"Bridge {PROSE} {PROSE} 1 2",
    f"""<div>{LINKS}</div><div><h1>Bridge</h1><p>{PROSE}</p><p>Yes.</p><p>{PROSE}</p></div>
    <div>{LINKS}</div><div>&copy; 2020 Example. All rights reserved.</div>""": f"Bridge {PROSE} Yes. {PROSE}",
    '<title>T</title><article><p>caf&eacute;<br>&#x1F642; &lt;p&gt; a<script>"</p>"</script>b<!-- c --><![x]>': (
        "café 🙂 <p> ab"
    ),
    f'<main><article><p>{PROSE}</article><div class="x7"><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}</div></main>': PROSE,
    f"<nav>{LINKS}</nav><footer>{COMMENT_TEXT}</footer>": "",
    "<div>" * 5000 + f"<article>{f'<p>{PROSE}' * 5000}": " ".join([PROSE] * 5000),
    f"""<article><h1>Bridge</h1><p>{PROSE}<h2 id="related-work"><a href="#related-work">Related work</a></h2>
    <p>The mayor said: {COMMENT_TEXT}<div><button>Copy</button><pre>x = 1 <span class="comment"># one</span></pre></div>
    <h2>Discussion</h2><p>{PROSE}<p>Copyright 2020 the council. All rights reserved.</article>""": (
        f"Bridge {PROSE} Related work The mayor said: {COMMENT_TEXT} x = 1 # one Discussion {PROSE} "
        "Copyright 2020 the council. All rights reserved."
    ),
    f"<p>{PROSE}</p>": PROSE,
    PROSE: PROSE,
    "<html><body><p>Short.</p></body></html>": "Short.",
    "": "",
    None: "",
}


@pytest.fixture(scope="module")
def pages(spark, sample_dir):
    return read_table(spark, sample_dir, "pages")


@pytest.fixture(scope="module")
def model(pages):
    return train_extractor(generate_pseudo_labelled_pages(pages))


def extract_texts(spark, model, html_pages):
    pages_df = spark.createDataFrame(
        [(page, "clashes") for page in html_pages], "html string, text string"
    ).coalesce(2)
    return [row.text for row in extract_main_text(pages_df, model).collect()]


def test_viterbi_matches_exhaustive_search():
    rng = random.Random(0)
    for _ in range(50):
        emissions, same_label_weights = (
            [rng.gauss() for _ in range(7)] for _ in range(2)
        )
        transitions = [[rng.gauss(), rng.gauss()] for _ in range(2)]
        scores = {
            labels: sum(compress(emissions, labels))
            + sum(
                transitions[a][b] + weight * (a == b)
                for (a, b), weight in zip(pairwise(labels), same_label_weights[1:])
            )
            for labels in product([False, True], repeat=7)
        }
        crf = ChainCrf(
            dict(zip("abcdefg", emissions)),
            transitions,
            dict(zip("abcdefg", same_label_weights)),
        )
        assert tuple(crf.decode("abcdefg")) == max(scores, key=scores.get)


def test_crf_learns_to_infer_labels_from_neighbours():
    crf = fit_crf(
        [
            ([["on"], ["same"], ["same"]], [True] * 3),
            ([["off"], ["same"], ["same"]], [False] * 3),
        ]
        * 20
    )
    assert crf.decode([["on"], ["same"], ["same"]]) == [True] * 3
    assert crf.decode([["off"], ["same"], ["same"]]) == [False] * 3


def test_crf_learns_feature_dependent_transitions():
    same = [TRANSITION_PREFIX + "same"]
    flip = [TRANSITION_PREFIX + "flip"]
    examples = [
        ([["on"], same, flip], [True, True, False]),
        ([["off"], same, flip], [False, False, True]),
    ]
    assert fit_crf(examples * 20).decode([["on"], flip, same, flip, flip]) == [
        True,
        False,
        False,
        True,
        False,
    ]


def test_extracts_expected_text_from_handwritten_and_edge_case_pages(spark, model):
    assert extract_texts(spark, model, PAGES) == list(PAGES.values())


def test_exact_match_rate_on_unseen_layouts(spark, model):
    layouts = [
        RandomLayout(f"{PROSE} {COMMENT_TEXT}".split(), seed)
        for seed in range(10_000, 10_300)
    ]
    texts = extract_texts(spark, model, [page.html for page in layouts])
    assert sum(
        text == " ".join(page.main_blocks) for text, page in zip(texts, layouts)
    ) >= 0.9 * len(layouts)


def test_exact_match_rate_on_common_site_templates(spark, model):
    cases = [
        render_page(template, f"{PROSE} {COMMENT_TEXT}".split(), seed)
        for template in SITE_TEMPLATES.values()
        for seed in range(10)
    ]
    texts = extract_texts(spark, model, [page for page, _ in cases])
    assert sum(
        text == article for text, (_, article) in zip(texts, cases)
    ) >= 0.95 * len(cases)


def test_malformed_html_yields_only_input_words(spark, model):
    tags = (
        "a article aside button div form h1 h2 header li main p pre table td tr".split()
    )
    fragments = [
        *(f"<{tag}>" for tag in tags),
        *(f"</{tag}>" for tag in tags),
        '<b class="ad">',
        "<input>",
    ]
    words = ["Comments", "wrote:", "Yes."]
    texts = extract_texts(
        spark,
        model,
        generate_random_texts(
            2000, [*fragments, *(f" {word} " for word in 3 * words)], 40
        ),
    )
    assert {word for text in texts for word in text.split()} == set(words)


def test_extracts_article_from_every_sample_page(pages, model):
    for page in collect_by_id(extract_main_text(pages, model), "page_id").values():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        assert page.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_training_on_empty_crawl_produces_usable_model(spark, pages):
    model = train_extractor(generate_pseudo_labelled_pages(pages.limit(0)))
    assert extract_main_text(pages.limit(0), model).collect() == []
    assert extract_texts(spark, model, [f"<nav>{LINKS}</nav><article><p>{PROSE}"]) == [
        PROSE
    ]
