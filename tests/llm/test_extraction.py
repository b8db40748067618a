import html
import re

import numpy as np
import pytest

from accrete.llm import jobs, lstm
from accrete.llm.extraction import BlockLabeller
from accrete.llm.page_blocks import read_page
from accrete.llm.page_samples import generate_labelled_pages
from accrete.sources.inputs import input_path
from accrete.sources.literals import literal_rows
from tests.llm.corpus import with_conflicting_columns
from tests.llm.made_up_pages import (
    FIRST_PARAGRAPH,
    LAYOUTS,
    MAIN_TEXT,
    SECOND_PARAGRAPH,
    SOURCES,
    UNSEEN_LAYOUTS,
    PAGE_WITH_SOURCES,
)


@pytest.fixture(scope="module")
def labeller(spark, small_dir):
    return BlockLabeller.fit(
        generate_labelled_pages(spark.read.parquet(input_path(small_dir, "pages")))
    )


def run_extraction(spark, labeller, pages):
    pages_df = with_conflicting_columns(
        literal_rows(spark, enumerate(pages), "page_id long, html string")
    )
    texts_df = pages_df.select("page_id", labeller.main_text("html"))
    return [text for _, text in sorted(texts_df.collect())]


def get_article_text(page):
    blocks = re.split("</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1])
    block_words = (
        html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
    )
    return "\n".join(" ".join(words) for words in block_words if words)


def test_extracts_exact_article_text_from_unseen_pages(spark, labeller, sample_dir):
    pages_df = spark.read.parquet(input_path(sample_dir, "pages"))
    for page, text in pages_df.select("html", labeller.main_text("html")).collect():
        assert text == get_article_text(page)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(spark, labeller, layout):
    assert run_extraction(spark, labeller, [LAYOUTS[layout]]) == [MAIN_TEXT]


def test_job_extracts_articles_from_all_known_and_most_unseen_layouts(spark, tmp_path):
    pages = [*LAYOUTS.values(), PAGE_WITH_SOURCES, None, *UNSEEN_LAYOUTS]
    pages_df = literal_rows(
        spark, [(n, None, page) for n, page in enumerate(pages)], jobs.PAGE_COLUMNS
    )
    pages_df.write.parquet(input_path(str(tmp_path), "pages"))
    texts = [
        row.text for row in sorted(jobs.page_texts(spark, str(tmp_path)).collect())
    ]
    known = texts[: -len(UNSEEN_LAYOUTS)]
    unseen = texts[-len(UNSEEN_LAYOUTS) :]
    assert known == [*[MAIN_TEXT] * len(LAYOUTS), "\n".join([MAIN_TEXT, *SOURCES]), ""]
    assert unseen.count(MAIN_TEXT) >= 0.7 * len(unseen)


def test_handles_empty_malformed_and_large_pages(spark, labeller):
    menu = "<nav><a>Home</a></nav>"
    long_page = f"{menu}<article>{f'<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}' * 5000}</article><footer>End</footer>"
    pages = [None, "", "<", "<!--", "<![x y]>", f"{menu}<script>a<b", "<div>" * 50_000]
    texts = run_extraction(spark, labeller, [*pages, long_page, long_page])
    assert texts[:7] == [""] * 7
    assert texts[7:] == ["\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 5000)] * 2


def test_blocks_are_decoded_and_split_at_block_tags_only():
    page = """<div>a<b>b</b> &lt;c&#62;&nbsp;
        d<br>e<span hidden>x</span><svg><text>x</text></svg>f
        <ul><li>one<li><a>two</a></ul>tail</div>"""
    assert [
        (block.text, block.element.tag, block.linked) for block in read_page(page)[1]
    ] == [
        ("ab <c> d ef", "div", 0),
        ("one", "li", 0),
        ("two", "li", 3),
        ("tail", "div", 0),
    ]


def test_logits_match_reference_lstm():
    rng = np.random.default_rng(2)
    lengths = np.array([3, 0, 5, 1])
    weights = lstm.initialize_weights(1, 4, rng)
    embeddings = rng.normal(size=(9, 4))
    expected = embeddings @ weights["readout"][2] + weights["bias"]
    for sequence in np.split(np.arange(9), np.cumsum(lengths)):
        for direction, order in enumerate([sequence, sequence[::-1]]):
            hidden = cell = np.zeros(4)
            for t in order:
                gates = [*embeddings[t], *hidden] @ weights["gates"][
                    direction
                ] + weights["gate_bias"][direction, 0]
                input_gate, forget_gate, output_gate, _ = np.split(
                    1 / (1 + np.exp(-2 * gates)), 4
                )
                cell = forget_gate * cell + input_gate * np.tanh(gates[12:])
                hidden = output_gate * np.tanh(cell)
                expected[t] += hidden @ weights["readout"][direction]
    assert lstm.compute_logits(weights, embeddings, lengths) == pytest.approx(expected)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1])
    weights = {
        name: weight.astype(float)
        for name, weight in lstm.initialize_weights(6, 4, rng).items()
    }
    features = 10 * rng.normal(size=(9, 6))
    labels = rng.integers(2, size=9)

    def compute_loss(overrides):
        logits = lstm.compute_logits(
            weights | overrides, lstm.embed(weights | overrides, features), lengths
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in lstm.compute_gradients(
        weights, features, lengths, labels
    ).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx(np.sum(gradient * step), rel=1e-4)


def test_context_is_bidirectional_and_does_not_leak_across_sequences():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 7, 3])
    weights = lstm.initialize_weights(1, 4, rng)
    embeddings = rng.normal(size=(12, 4))
    baseline = lstm.compute_logits(weights, embeddings, lengths)
    embeddings[5] += 1
    changed = ~np.isclose(
        lstm.compute_logits(weights, embeddings, lengths), baseline, rtol=0, atol=1e-9
    )
    assert np.flatnonzero(changed).tolist() == list(range(2, 9))


def test_empty_input_returns_no_rows(spark, tmp_path):
    literal_rows(spark, [], jobs.PAGE_COLUMNS).write.parquet(
        input_path(str(tmp_path), "pages")
    )
    result_df = jobs.page_texts(spark, str(tmp_path))
    assert result_df.columns == ["page_id", "url", "text", "n_chars"]
    assert result_df.collect() == []
