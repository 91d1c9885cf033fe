"""Extract the main text of web pages with a conditional random field over their leaf blocks."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.llm.batches import map_texts
from eventimpact.llm.crf import ChainCrf, fit_crf
from eventimpact.llm.html_blocks import Block, parse_blocks
from eventimpact.llm.page_layouts import RandomLayout

MAX_TRAINING_PAGES = 1_000
MAX_SOURCE_PAGES = 100
NUM_LAYOUTS = 900

_FILLER_WORDS = "Lorem ipsum dolor sit amet, consectetur adipiscing elit.".split()


def generate_pseudo_labelled_pages(
    pages: DataFrame,
    max_source_pages: int = MAX_SOURCE_PAGES,
    num_layouts: int = NUM_LAYOUTS,
) -> DataFrame:
    """Generate training rows (``html``, ``main_blocks``) from an unlabelled crawl.

    Up to ``max_source_pages`` pages are sampled by a hash of ``page_id``. Pages with explicit article markup are
    labelled from that markup. The sampled text also fills ``num_layouts`` synthetic layouts, so the model learns
    not to depend on such markup.
    """
    ids = [
        row.page_id
        for row in pages.select("page_id")
        .orderBy(F.xxhash64("page_id"))
        .take(max_source_pages)
    ]
    sample = (
        pages.filter(F.col("page_id").isin(ids))
        .select("html")
        .orderBy(F.xxhash64("html"))
        .limit(max_source_pages)
    )

    def label_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labelled, words = [], []
        for html in (
            html for batch in batches for html in batch["html"].drop_null().to_pylist()
        ):
            content_blocks = [
                block
                for block in parse_blocks(html)
                if "furniture" not in block.features
            ]
            words += (word for block in content_blocks for word in block.text.split())
            if article_texts := [
                block.text for block in content_blocks if "in article" in block.features
            ]:
                labelled.append({"html": html, "main_blocks": article_texts})
        synthetic_pages = (
            RandomLayout(words or _FILLER_WORDS, seed) for seed in range(num_layouts)
        )
        labelled += (
            {"html": page.html, "main_blocks": page.main_blocks}
            for page in synthetic_pages
        )
        yield pa.RecordBatch.from_pylist(labelled)

    # Add an empty page so the task still runs and generates synthetic layouts when the input is empty.
    empty_page = pages.sparkSession.sql("SELECT '' AS html")
    sources = (
        sample.select(F.col("html").cast("string"))
        .union(empty_page)
        .repartition(1)
        .sortWithinPartitions("html")
    )
    return sources.mapInArrow(label_pages, "html string, main_blocks array<string>")


def train_extractor(
    labelled: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> ChainCrf:
    """Fit a CRF on up to ``max_pages`` rows of ``html`` and ``main_blocks`` (main-content block texts, in order)."""
    sample = (
        labelled.select("html", "main_blocks")
        .dropna()
        .orderBy(F.xxhash64("html"))
        .limit(max_pages)
    )
    training_data = sample.mapInArrow(
        _extract_block_features, "features array<array<string>>, labels array<boolean>"
    ).toArrow()
    return fit_crf(
        list(
            zip(
                training_data["features"].to_pylist(),
                training_data["labels"].to_pylist(),
            )
        )
    )


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Add a ``text`` column: the blocks of the full ``html`` that ``model`` labels as main content, joined by spaces.

    Character references are decoded and whitespace is collapsed. Null or empty pages, and pages without an article,
    produce an empty string. All rows, including duplicates, and all columns are preserved, except that an existing
    ``text`` column is replaced. Empty input returns no rows.
    """

    def extract_text(html: str) -> str:
        blocks = parse_blocks(html)
        predictions = model.decode([block.features for block in blocks])
        return " ".join(
            block.text for block, is_main in zip(blocks, predictions) if is_main
        )

    return map_texts(
        pages,
        "text string",
        lambda: lambda htmls: (list(map(extract_text, htmls.to_pylist())),),
        "html",
    )


def _extract_block_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"features": pa.list_(pa.list_(pa.string())), "labels": pa.list_(pa.bool_())}
    )
    for batch in batches:
        pages = [parse_blocks(html) for html in batch["html"].to_pylist()]
        features = [[sorted(block.features) for block in blocks] for blocks in pages]
        yield pa.record_batch(
            [
                features,
                list(map(_align_labels, pages, batch["main_blocks"].to_pylist())),
            ],
            schema=schema,
        )


def _align_labels(blocks: list[Block], main_blocks: list[str | None]) -> list[bool]:
    """Label blocks by matching them to ``main_blocks`` in order, skipping texts that match no block on the page."""
    block_texts = {block.text for block in blocks}
    pending_texts = [text for text in reversed(main_blocks) if text in block_texts]
    labels = []
    for block in blocks:
        labels.append(pending_texts[-1:] == [block.text])
        if labels[-1]:
            pending_texts.pop()
    return labels
