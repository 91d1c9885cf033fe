"""Verify near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from eventimpact.llm import set_blocks, similarity_graph
from eventimpact.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from eventimpact.llm.shingles import Similarity
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id


def brute_force_duplicate_groups(texts, width, percent):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        } - {()}
    component = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted([component[left], component[right]])
            if low != high:
                component = {
                    doc_id: low if label == high else label
                    for doc_id, label in component.items()
                }
    return {
        doc_id: (len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in component.items()
    }


def collect_duplicate_groups(docs, *args):
    rows = collect_by_id(find_near_duplicate_groups(docs, *args))
    return {
        doc_id: (row.n_shingles, row.component_id, row.kept)
        for doc_id, row in rows.items()
    }


def generate_near_duplicate_texts(seed):
    """Generate overlapping chains, near-threshold clusters, a template with varying suffixes, and very short texts."""
    rng = random.Random(seed)

    def random_words(count):
        return [f"w{rng.randrange(10**6)}" for _ in range(count)]

    chain = random_words(400)
    template = random_words(80)
    texts = [chain[start : start + 90] for start in range(0, 300, 6) if start != 150]
    texts += [template + random_words(rng.randrange(6, 30)) for _ in range(80)]
    for original in (random_words(length) for length in (12, 40, 100, 300)):
        texts += [
            [word if rng.random() > 0.025 else random_words(1)[0] for word in original]
            for _ in range(40)
        ]
    texts += [rng.choices("aAb", k=rng.randrange(9)) for _ in range(60)]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize(
    "width, percent, short_list", [(3, 85, 16), (5, 80, 1), (3, 85, 1000)]
)
def test_groups_match_brute_force_across_settings(docs_of, width, percent, short_list):
    texts = generate_near_duplicate_texts(short_list) + EDGE_CASE_TEXTS * 2
    actual = collect_duplicate_groups(
        docs_of(texts), Similarity(width, percent), short_list
    )
    assert actual == brute_force_duplicate_groups(
        dict(enumerate(texts)), width, percent
    )


def test_cluster_just_below_threshold_is_exact_without_enumerating_all_pairs(
    docs_of, monkeypatch
):
    rng = random.Random(0)
    pair_counts = []
    try_pairs = similarity_graph._SimilarityGraph.try_pairs
    edits = (rng.sample(range(150), 3) for _ in range(500))
    texts = [
        " ".join(f"x{doc_id}" if i in edited else f"w{i}" for i in range(150))
        for doc_id, edited in enumerate(edits)
    ]

    def try_pairs_spy(graph, pairs):
        pair_counts.append(pairs.distinct().count())
        try_pairs(graph, pairs)

    monkeypatch.setattr(similarity_graph._SimilarityGraph, "try_pairs", try_pairs_spy)
    monkeypatch.setattr(set_blocks, "BLOCK_SETS", 200)
    assert collect_duplicate_groups(
        docs_of(texts), Similarity(3, 85)
    ) == brute_force_duplicate_groups(dict(enumerate(texts)), 3, 85)
    assert len(pair_counts) == 4 and sum(pair_counts) < 10 * len(texts)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(docs_of):
    numbers = [str(number) for number in range(120_000)]
    letters = list("abcdefghijklmnopqrstuvw")
    texts = [
        numbers[:22],
        numbers[:19],
        letters,
        letters[:19],
        numbers,
        numbers[:110_000],
        numbers[:60_000],
    ]
    actual = collect_duplicate_groups(
        docs_of([" ".join(text) for text in texts]), Similarity(3, 85)
    )
    assert [actual[doc_id][1] for doc_id in range(7)] == [0, 0, 2, 3, 4, 4, 6]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  B"),
        (3, None),
        (4, None),
        (None, "a b"),
        (5, "x"),
        (5, "1 2 3 4 5 6"),
    ]
    deduplicated_df = drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )
    expected = [(1, "a b"), (3, None), (4, None), (5, "1 2 3 4 5 6"), (None, "a b")]
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == expected


def test_rejects_sketch_too_small_for_threshold():
    with pytest.raises(ValueError, match="large enough"):
        Similarity(percent=20, sketch_size=16)
