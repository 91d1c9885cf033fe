"""Test that winnowing finds exactly the same n-gram matches as a brute-force search."""

import re

import pytest

from eventimpact.llm import corpus, decontamination
from eventimpact.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, generate_random_texts


def tokenize(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(text, items):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        ngram_size = min(len(item), 13)
        ngrams = {
            item[start : start + ngram_size]
            for start in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        hit_positions,
        sorted(matched_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.fixture
def items_of(spark):
    return lambda items: spark.createDataFrame(
        items, "item_id bigint, text string"
    ).coalesce(1)


@pytest.mark.parametrize(
    "fits, short",
    [(True, ["One!", "a b a", "b " * 12]), (False, ["a b b a b a a b a"])],
)
def test_overlap_matches_brute_force_on_repetitive_and_edge_case_texts(
    docs_of, items_of, monkeypatch, fits, short
):
    for module in (decontamination, corpus):
        monkeypatch.setattr(module, "fits_broadcast", lambda _: fits)
    long = [
        text + "a " * 13
        for text in generate_random_texts(20, ["a ", "B, "], 30, seed=1)
    ]
    items = [
        *enumerate([*long, *short, None, "", "?!"]),
        (0, long[0]),
        (None, "again " * 20),
    ]
    texts = [
        *generate_random_texts(150, ["a ", "A-", "b\n", "b "], 120),
        *EDGE_CASE_TEXTS,
        *short,
        "c " * 50_000 + long[3],
    ]

    rows = collect_by_id(compute_benchmark_overlap(docs_of(texts), items_of(items)))
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        hit_positions = {
            position for span in row.spans for position in range(span.start, span.end)
        }
        assert (
            row.n_words,
            hit_positions,
            row.item_ids,
            row.contaminated,
        ) == brute_force_contamination(text, items)
        assert row.n_hit == len(hit_positions)


def test_drops_documents_with_at_least_five_percent_overlap(docs_of, items_of):
    passage = " ".join("abcdefghijklÉ")
    texts = [
        passage + " x" * 247,
        passage + " x" * 248,
        passage.upper(),
        passage.lower(),
        passage[2:],
        None,
    ]
    clean_df = drop_contaminated(docs_of(texts), items_of([(1, passage)]))
    assert sorted(collect_by_id(clean_df)) == [1, 3, 4, 5]


def test_empty_benchmark_has_no_hits_and_plan_avoids_udfs_and_cross_joins(
    spark, sample_dir
):
    docs_df, benchmark_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    assert (
        compute_benchmark_overlap(docs_df, benchmark_df.limit(0))
        .where("n_hit = 0 AND NOT contaminated")
        .count()
        == docs_df.count()
    )
    plan = (
        compute_benchmark_overlap(docs_df, benchmark_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
