"""Test context-aware toxicity scoring and abuse lexicon learning. The abusive sentences are synthetic."""

import math
import random
from string import ascii_lowercase

import pytest

from eventimpact.llm import abuse_lexicon, queries
from eventimpact.llm.corpus import read_table
from eventimpact.llm.toxicity import drop_toxic, train_toxicity_model
from eventimpact.llm.transducers import Transducer
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, generate_random_texts

TOXIC_TEXTS = [
    "You are a complete IDIOT.",
    "I will kill you!",
    "That is not true, you moron",
    "It is not. You’re stupid.",
    'She said "hello" but you are scum',
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I would never hurt you.",
    "He said you are an idiot.",
    'The sign read "I will kill you" in red.',
    "We will kill the process for you.",
    "Stupidity and oxymorons are topics.",
]


def test_transducer_composition_matches_sequential_application():
    rng = random.Random(0)

    def random_arcs():
        return {
            symbol: (rng.randrange(4), rng.choice("abc"), rng.random())
            for symbol in "abc"
        }

    first, second = (Transducer([random_arcs() for _ in range(4)]) for _ in range(2))
    for text in generate_random_texts(50, "abc", 12):
        intermediate = list(first.run(text))
        expected = zip(intermediate, second.run(symbol for symbol, _ in intermediate))
        for (symbol, weight), ((_, w1), (expected_symbol, w2)) in zip(
            first.then(second).run(text), expected, strict=True
        ):
            assert symbol == expected_symbol and math.isclose(weight, w1 * w2)


def test_toxicity_depends_on_word_context(docs_of):
    non_toxic_rows = drop_toxic(
        docs_of([*TOXIC_TEXTS, *NON_TOXIC_TEXTS, *EDGE_CASE_TEXTS])
    ).collect()
    assert [row.text for row in non_toxic_rows] == [*NON_TOXIC_TEXTS, *EDGE_CASE_TEXTS]


def test_learns_abusive_stem_but_not_benign_words_in_duplicated_toxic_text(
    spark, docs_of
):
    filler = generate_random_texts(200, [f"w{i} " for i in range(30)], 60)
    toxic = [f"{text}grobnak{n} and grobnak{n}s" for n, text in enumerate(filler[:20])]
    toxic += [f"innocent bystander {n} grobnaks grobnaks" for n in range(30)]
    label_rows = [(n, int(n < len(toxic))) for n in range(250)]
    labels = spark.createDataFrame(
        [*label_rows, (None, 1), (0, None)], "doc_id bigint, toxic int"
    )
    model = train_toxicity_model(docs_of(toxic + filler), labels)
    non_toxic_df = drop_toxic(
        docs_of(["w1 Grobnakish w2 grobnakery", "an innocent bystander and another"]),
        model,
    )
    assert list(model.lexicon) == ["grobnak"] and list(collect_by_id(non_toxic_df)) == [
        1
    ]


def test_learns_rare_insult_despite_near_duplicates_of_long_toxic_text(spark, docs_of):
    # All words, including the two insults, are synthetic.
    rng = random.Random(0)
    long_text = (
        " ".join("".join(rng.choices(ascii_lowercase, k=9)) for _ in range(400))
        + " grobnak" * 5
    )
    filler = generate_random_texts(200, [f"w{i} " for i in range(30)], 60)
    toxic = [f"{long_text} {n}" for n in range(1000)]
    toxic += [
        f"{text}{insult} and {insult}"
        for insult in ("grobnak", "zurfling")
        for text in filler[:20]
    ]
    label_rows = [(n, int(n < len(toxic))) for n in range(len(toxic + filler))]
    model = train_toxicity_model(
        docs_of(toxic + filler),
        spark.createDataFrame(label_rows, "doc_id bigint, toxic int"),
    )
    assert list(model.lexicon) == ["grobnak ", "zurfling "]
    assert list(
        collect_by_id(
            drop_toxic(docs_of(["w1 zurfling w2 zurfling", long_text[:200]]), model)
        )
    ) == [1]


def test_lexicon_is_independent_of_batch_size_and_limit_returns_prefix(
    spark, monkeypatch
):
    # The synthetic insults share stems so that their gains overlap and tie.
    rng = random.Random(1)
    insults = ["grobnak", "grobnel", "zurfling", "zurfax", "plimsk", "vornud"]
    rows = [(" ".join([*rng.choices(insults, k=2), str(n)]), 1) for n in range(60)]
    rows += [(f"grobe zurfo {rng.choice(insults)} {n}", 0) for n in range(12)]
    sample_df = spark.createDataFrame(rows, "text string, label int").coalesce(2)
    full_lexicon = list(abuse_lexicon.learn_lexicon(sample_df).items())
    assert (
        len(full_lexicon) > 3
        and list(abuse_lexicon.learn_lexicon(sample_df, 3).items()) == full_lexicon[:3]
    )
    monkeypatch.setattr(abuse_lexicon, "_TERMS_PER_PASS", 7)
    assert list(abuse_lexicon.learn_lexicon(sample_df).items()) == full_lexicon


def test_predicts_held_out_labels(spark, sample_dir):
    scores = queries.toxicity_scores(spark, sample_dir).where("held_out")
    predictions = scores.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).toPandas()
    assert predictions["score"].between(0, 1).all()
    assert predictions.groupby("toxic")["predicted"].mean().tolist() == [
        pytest.approx(0, abs=0.04),
        pytest.approx(1, abs=0.1),
    ]
    assert queries.training_labels(spark, sample_dir).join(scores, "doc_id").isEmpty()
