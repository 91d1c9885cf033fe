"""Learn a lexicon of abusive words and stems, in any language, from document-level labels.

Many harmless words occur only in toxic documents, by chance or because of duplicate documents. Terms are therefore
selected by greedy set cover: each is credited only for the toxic documents that earlier terms leave uncovered.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.llm.abuse_grammar import STEM_LENGTHS, TOKEN, WORD_DELIMITER
from eventimpact.llm.batches import iter_text_slices
from eventimpact.llm.corpus import measured
from eventimpact.scratch import materialize

# A toxic document is fully covered once the terms match this fraction of its words, and at least two words.
_FULL_COVERAGE_RATIO = 0.01
_FULL_COVERAGE_WORDS = 2
# A term's coverage of toxic documents must exceed its false-positive cost on clean documents by this margin.
_MIN_GAIN = 1.5
# Number of terms collected to the driver per pass. Affects the number of passes, but never which terms are selected.
_TERMS_PER_PASS = 256


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace curly apostrophes with ASCII ones, as the grammar expects."""
    return pc.replace_substring(pc.utf8_lower(texts), "’", "'")


def learn_lexicon(
    sample_df: DataFrame, max_terms: int | None = None
) -> dict[str, float]:
    """Learn terms from a bounded sample with ``text`` and ``label`` columns, weighting each by its precision.

    Selection considers all terms and stops when none reaches the minimum gain. If ``max_terms`` is set, only
    the first ``max_terms`` selected are returned.
    """
    candidates_df = (
        sample_df.mapInArrow(
            _aggregate_term_coverage, "term string, toxic double, clean double"
        )
        .groupBy("term")
        .agg(
            F.round(F.sum("toxic"), 6).alias("toxic"),
            F.round(F.sum("clean"), 6).alias("clean"),
        )
        .filter(F.col("toxic") - F.col("clean") >= _MIN_GAIN)
    )
    occurrences_df = (
        sample_df.filter("label = 1")
        .withColumn("document", F.xxhash64("text"))
        .mapInArrow(
            _extract_term_occurrences, "document bigint, term string, share double"
        )
        .join(measured(materialize(candidates_df, "candidate-terms")), "term")
    )
    return dict(
        islice(_cover(materialize(occurrences_df, "term-occurrences")), max_terms)
    )


def _cover(occurrences_df: DataFrame) -> Iterator[tuple[str, float]]:
    """Yield (term, precision) in selection order. Each pass re-ranks all terms and collects the top candidates."""
    selected_terms = []
    while True:
        uncovered_df = _get_uncovered_occurrences(occurrences_df, selected_terms)
        candidates = (
            uncovered_df.groupBy("term", "toxic", "clean")
            .agg(
                F.round(
                    F.sum(F.least("share", "unexplained")) - F.col("clean"), 6
                ).alias("gain")
            )
            .filter(F.col("gain") >= _MIN_GAIN)
            .orderBy(
                F.desc("gain"),
                F.col("clean") - F.col("toxic"),
                F.desc(F.length("term")),
                "term",
            )
            .take(_TERMS_PER_PASS)
        )
        if not candidates:
            return
        candidates.sort(
            key=lambda row: (row.clean - row.toxic, -len(row.term), row.term)
        )
        terms = [row.term for row in candidates]
        has_more = len(candidates) == _TERMS_PER_PASS
        occurrences = (
            uncovered_df.filter(F.col("term").isin(terms))
            .select("document", "term", "share", "unexplained")
            .toArrow()
        )
        for index in _select_terms_greedily(
            occurrences, terms, np.array([row.clean for row in candidates]), has_more
        ):
            term, toxic, clean, _ = candidates[index]
            selected_terms.append(term)
            yield term, toxic / (toxic + clean + 1)
        if not has_more:
            return


def _get_uncovered_occurrences(
    occurrences_df: DataFrame, selected_terms: list[str]
) -> DataFrame:
    """Return occurrences of unselected terms in documents that still have an uncovered fraction (``unexplained``)."""
    is_selected = F.col("term").isin(selected_terms)
    residual_df = (
        occurrences_df.filter(is_selected)
        .groupBy("document")
        .agg((1 - F.sum("share")).alias("unexplained"))
    )
    unselected_df = occurrences_df.filter(~is_selected).join(
        F.broadcast(residual_df), "document", "left"
    )
    return unselected_df.fillna({"unexplained": 1.0}).filter("unexplained > 0")


def _select_terms_greedily(
    occurrences: pa.Table, candidates: list[str], costs: np.ndarray, has_more: bool
) -> Iterator[int]:
    """Yield candidate indices greedily, breaking ties by lowest index, while no uncollected term could rank higher.

    Marginal gains never increase, so a candidate that still ranks at least as high as the lowest-ranked one did
    initially also outranks every uncollected term.
    """
    _, first_indices, doc_indices = np.unique(
        occurrences["document"].to_numpy(), return_index=True, return_inverse=True
    )
    term_indices = pc.index_in(occurrences["term"], pa.array(candidates)).to_numpy()
    coverage = occurrences["share"].to_numpy()
    uncovered = occurrences["unexplained"].to_numpy()[first_indices]
    threshold = None if has_more else (_MIN_GAIN, -len(candidates))
    while len(term_indices):
        gains = (
            np.bincount(
                term_indices, np.minimum(coverage, uncovered[doc_indices]), len(costs)
            )
            - costs
        ).round(6)
        threshold = threshold or min((gain, -index) for index, gain in enumerate(gains))
        best_index = int(gains.argmax())
        if (gains[best_index], -best_index) < threshold:
            return
        yield best_index
        is_selected = term_indices == best_index
        uncovered[doc_indices[is_selected]] -= coverage[is_selected]
        keep_mask = ~is_selected & (uncovered[doc_indices] > 0)
        doc_indices = doc_indices[keep_mask]
        term_indices = term_indices[keep_mask]
        coverage = coverage[keep_mask]


def _compute_term_coverage(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (terms, term indices, coverage fractions, text indices) for each stem length and for whole words."""
    counters = [
        Counter(TOKEN.findall(text)) for text in normalize_texts(texts).to_pylist()
    ]
    required_counts = np.maximum(
        _FULL_COVERAGE_WORDS,
        _FULL_COVERAGE_RATIO * np.array([counter.total() for counter in counters]),
    )
    row_indices = np.repeat(np.arange(len(counters)), list(map(len, counters)))
    counts = np.fromiter(
        (count for counter in counters for count in counter.values()), np.int64
    )
    words = pa.array(
        [word for counter in counters for word in counter], pa.string()
    ).dictionary_encode()
    codes = words.indices.to_numpy()
    lengths = pc.utf8_length(words.dictionary).to_numpy()

    forms = {
        length: pc.utf8_slice_codeunits(words.dictionary, 0, length)
        for length in STEM_LENGTHS
    }
    forms[1] = pc.binary_join_element_wise(words.dictionary, WORD_DELIMITER, "")
    for min_length, form in forms.items():
        terms = form.dictionary_encode()
        length_mask = (lengths >= min_length)[codes]
        keys = (
            row_indices[length_mask] << 32
            | terms.indices.to_numpy()[codes[length_mask]]
        )
        pairs, pair_indices = np.unique(keys, return_inverse=True)
        coverage = np.minimum(
            1,
            np.bincount(pair_indices, counts[length_mask])
            / required_counts[pairs >> 32],
        )
        yield terms.dictionary, pairs & 0xFFFFFFFF, coverage, pairs >> 32


def _aggregate_term_coverage(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_slices(batches):
        labels = batch["label"].to_numpy()
        for terms, term_indices, coverage, row_indices in _compute_term_coverage(texts):
            toxic = np.bincount(
                term_indices, coverage * labels[row_indices], len(terms)
            )
            # An isolated occurrence does not flag a clean document, so square the coverage to discount small values.
            clean = np.bincount(
                term_indices, coverage**2 * (1 - labels[row_indices]), len(terms)
            )
            yield pa.record_batch(
                {
                    "term": terms,
                    "toxic": toxic.astype(float),
                    "clean": clean.astype(float),
                }
            )


def _extract_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_slices(batches):
        for terms, term_indices, coverage, row_indices in _compute_term_coverage(texts):
            doc_hashes = batch["document"].take(row_indices)
            yield pa.record_batch(
                {
                    "document": doc_hashes,
                    "term": terms.take(term_indices),
                    "share": coverage,
                }
            )
