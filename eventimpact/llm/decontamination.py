"""Detect benchmark passages in a corpus using winnowing (Schleimer, Wilkerson and Aiken, 2003) in Spark expressions.

Each benchmark item is split into sliding *windows* of consecutive words. A window's *fingerprint* is its minimum
k-gram hash, so adjacent windows usually share one. Identical windows have identical fingerprints, so joining the
corpus to the benchmark on fingerprint produces no false negatives. Each candidate match is then expanded to the
full window and verified by exact comparison.

The benchmark is deduplicated before both joins to avoid fan-out on phrases shared by many items.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventimpact.llm.corpus import measured, unique_column_name
from eventimpact.operators.joins import fits_broadcast
from eventimpact.scratch import materialize

WINDOW_WORDS = 13
KGRAM_WORDS = 7
CONTAMINATION_THRESHOLD_PERCENT = 5

_WORD_PATTERN = r"[0-9A-Za-z\x80-\x{10FFFF}]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BITMAP_WORDS = 2**20
_POSITION_BITS = 31
_KGRAM_SENTINEL = 2**63 - 1


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` per row of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than
    ``window_words`` forms a single window. ``n_hit`` counts the words covered by any matching window, and ``spans``
    lists their contiguous ranges (zero-based, end-exclusive). A document is contaminated if at least ``percent``
    percent of its words match.

    Null and empty texts have no words in either input. Items with a null ``item_id`` still match but are omitted
    from ``item_ids``, which is deduplicated. Rows with a null or duplicate ``doc_id`` are each scored on their own
    text. Other columns are ignored, and an empty benchmark produces no matches.
    """
    matches = _find_matching_documents(docs, benchmark, window_words).drop("n_words")
    n_words = F.regexp_count(_text(), F.lit(_WORD_PATTERN)).cast("bigint")
    word_counts = docs.select(_row_key().alias("row"), n_words.alias("n_words"))
    return (
        word_counts.join(matches, "row", "left")
        .selectExpr(
            "row.doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(spans, array()) AS spans",
        )
        .withColumn("contaminated", _is_contaminated(percent))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``compute_benchmark_overlap`` flags as contaminated, preserving all columns."""
    flagged = _find_matching_documents(docs, benchmark, window_words).filter(
        _is_contaminated(percent)
    )
    join_key = unique_column_name(docs, "row")
    contaminated = materialize(
        flagged.select(F.col("row").alias(join_key)), "contaminated"
    )
    return docs.join(measured(contaminated), _row_key() == F.col(join_key), "left_anti")


def _find_matching_documents(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` for documents that contain a benchmark window."""
    windows = materialize(
        _build_benchmark_windows(benchmark, window_words), "benchmark-windows"
    )
    # Short items need a smaller winnowing window. Use a separate pass so that full windows keep sparse fingerprints.
    min_length = windows.agg(F.min("length")).first()[0] or window_words
    tiers = {min_length: windows.filter(F.col("length") < window_words)}
    tiers[window_words] = windows.filter(F.col("length") == window_words)

    tokenized = docs.select(
        _row_key().alias("row"), _prevent_inlining(_words()).alias("words")
    )
    candidates = reduce(
        DataFrame.union,
        (
            _find_candidate_matches(tokenized, tier, size)
            for size, tier in tiers.items()
        ),
    )
    matches = candidates.join(measured(windows.select("passage", "item_id")), "passage")
    matched_positions = F.flatten(
        F.transform("spans", lambda span: F.sequence(span.start, span.end - 1))
    )
    return (
        matches.groupBy("row", "n_words")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.collect_set("span").alias("spans"),
        )
        .withColumn(
            "hit", _prevent_inlining(F.sort_array(F.array_distinct(matched_positions)))
        )
        .select(
            "row",
            "n_words",
            F.size("hit").cast("bigint").alias("n_hit"),
            "item_ids",
            _positions_to_spans("hit").alias("spans"),
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    return (
        benchmark.select("item_id", _words().alias("words"))
        .filter("size(words) > 0")
        .withColumn("length", F.least(F.size("words"), F.lit(window_words)))
        .withColumn("start", F.expr("explode(sequence(1, size(words) - length + 1))"))
        .selectExpr(
            "item_id",
            "length",
            "array_join(slice(words, start, length), ' ') AS passage",
        )
        .distinct()
    )


def _find_candidate_matches(
    tokenized: DataFrame, windows: DataFrame, window_size: int
) -> DataFrame:
    """Return the ``span`` and ``passage`` of each document location whose fingerprint matches a benchmark window."""
    prefixes = windows.select(
        "length", F.slice(F.split("passage", " "), 1, window_size).alias("words")
    )
    anchors = (
        _winnow(prefixes, window_size)
        .selectExpr("fingerprint", "position AS offset", "length")
        .distinct()
    )
    anchors = materialize(anchors, "benchmark-fingerprints")
    fingerprints = _winnow(tokenized, window_size)
    max_length = windows.agg(F.max("length")).first()[0] or 0

    can_broadcast = fits_broadcast(anchors)
    # Carry only the words near each fingerprint into the join. Codegen defers the slice until a row matches.
    snippets = (
        fingerprints if can_broadcast else _prefilter_by_bitmap(fingerprints, anchors)
    ).selectExpr(
        "row",
        "bigint(size(words)) AS n_words",
        "fingerprint",
        "position",
        f"slice(words, greatest(position - {window_size}, 0) + 1, {window_size + max_length}) AS near",
    )
    return (
        snippets.join(
            anchors.hint("broadcast" if can_broadcast else "merge"), "fingerprint"
        )
        .filter("position >= offset AND position - offset + length <= n_words")
        .selectExpr(
            "row",
            "n_words",
            "named_struct('start', position - offset, 'end', position - offset + length) AS span",
            f"array_join(slice(near, greatest(least(position, {window_size}) - offset, 0) + 1, length), ' ') AS passage",
        )
    )


def _winnow(df: DataFrame, window_size: int) -> DataFrame:
    """Return one row per ``fingerprint`` and ``position`` in ``words``: each window's leftmost minimum k-gram hash.

    Each k-gram is packed into a long (hash in the high bits, position in the low bits), so one minimum yields both.
    This also keeps the generated method under the JVM's 8,000-byte JIT compilation limit.
    """
    k = min(KGRAM_WORDS, window_size)
    n_kgrams = window_size - k + 1
    kgram_sql = f"shiftleft(xxhash64({', '.join(f'hashes[i + {offset}]' for offset in range(k))}), {_POSITION_BITS}) | i"
    kgrams_sql = f"IF(size(hashes) < {window_size}, NULL, transform(sequence(0, size(hashes) - {k}), i -> {kgram_sql}))"

    def min_kgram(*offsets: int) -> Column:
        return F.least(
            F.lit(_KGRAM_SENTINEL),
            *(F.get("grams", F.col("i") + offset) for offset in offsets),
        )

    # The minimum changes when the k-gram leaving or entering the window is smaller than all the shared k-grams.
    is_new_min = (F.col("i") == 0) | (
        min_kgram(-1, n_kgrams - 1) < min_kgram(*range(n_kgrams - 1))
        if n_kgrams > 1
        else True
    )
    return (
        df.withColumn(
            "hashes",
            _prevent_inlining(F.transform("words", lambda word: F.xxhash64(word))),
        )
        .withColumn("grams", _prevent_inlining(F.expr(kgrams_sql)))
        .withColumn(
            "i", F.expr(f"explode(sequence(0, array_size(grams) - {n_kgrams}))")
        )
        .filter(is_new_min)
        .withColumn("choice", min_kgram(*range(n_kgrams)))
        .withColumn("fingerprint", F.shiftright("choice", _POSITION_BITS))
        .withColumn(
            "position", F.col("choice").bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        )
    )


def _prefilter_by_bitmap(fingerprints: DataFrame, anchors: DataFrame) -> DataFrame:
    """Prefilter fingerprints against a fixed-size bitmap of the benchmark anchors to reduce shuffle volume."""
    bucket = F.pmod(F.shiftright("fingerprint", 6), _BITMAP_WORDS)
    bit_mask = F.expr("shiftleft(1L, int(fingerprint & 63))")
    bitmap = anchors.groupBy(bucket.alias("cell")).agg(F.bit_or(bit_mask).alias("bits"))
    is_set = (bucket == F.col("cell")) & (bit_mask.bitwiseAND(F.col("bits")) != 0)
    return fingerprints.join(F.broadcast(bitmap), is_set, "left_semi")


def _positions_to_spans(positions_col: str) -> Column:
    """Merge consecutive positions in a sorted array into end-exclusive spans."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions_col,
            lambda position, i: ~F.get(positions_col, i + step).eqNullSafe(
                position + step
            ),
        )

    def make_span(first: Column, last: Column) -> Column:
        return F.struct(first.alias("start"), (last + 1).alias("end"))

    return F.zip_with(find_boundaries(-1), find_boundaries(1), make_span)


def _prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimizer does not inline it into filters and lambdas."""
    return F.explode(F.array(expr))


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _words() -> Column:
    """Tokenize ``text``, lowercasing only A-Z. ``lower`` is much faster than ``translate`` but only safe on ASCII."""
    text = _text()
    is_ascii = F.octet_length(text) == F.length(text)
    lowered = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0)


def _row_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _is_contaminated(percent: int) -> Column:
    return F.expr(f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words")
