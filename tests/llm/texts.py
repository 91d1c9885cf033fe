"""Synthetic edge-case texts and helpers for text processing tests."""

import random

from pyspark.sql import DataFrame, Row

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  two spaces,\n\n a tab\t and we'll end in three   ",
    "no\u00a0break \u00a0space \u2003 em\u3000wide \x85 next \x1c file \u200b zero",
    "ΟΔΟΣ ΟΔΟΣ. İstanbul Straße ÉCOLE e\u0301cole \u0301 K\u212a",
    "漢字かな交じり文 🙂👩\u200d👩\u200d👧 𝒳 \x00 null",
    "<|endoftext|> a<|endoftext|><|startoftext|> <|ENDOFTEXT|>  <|endoftext|",
    "12345 67.89 'll 'S --- ===== " + "a" * 301 + " " + "ab" * 150 + " " + "!" * 77,
    "same line\nsame line\n \n \nsame line\r\nother",
    "again " * 50,
]


def generate_random_texts(
    count: int, alphabet: str | list[str], max_length: int, seed: int = 0
) -> list[str]:
    """Generate texts of random length by sampling elements of ``alphabet``."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(max_length)))
        for _ in range(count)
    ]


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    """Collect rows into a dict indexed by the ``key`` column, asserting that its values are unique."""
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names conflict with the operators' output and intermediate columns."""
    column_names = "id row text_hash node size count label score kept n_words n_tokens token_ids words secrets redacted"
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in column_names.split()))
