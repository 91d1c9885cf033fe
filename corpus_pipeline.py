"""A five-stage pipeline that converts raw documents to token ids for training.

Each stage reads the previous stage's output back from Parquet, so losing an executor recomputes at most one
stage. All stages except the last preserve their input columns. Null and empty texts pass every filter and
produce no tokens, and an empty input table produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from eventimpact.llm.bpe import BytePairCodec
from eventimpact.llm.corpus import read_table
from eventimpact.llm.decontamination import drop_contaminated
from eventimpact.llm.near_duplicates import drop_near_duplicates
from eventimpact.llm.phrases import resolve_tokenizer_path
from eventimpact.llm.queries import BYTE_LEVEL_TOKENIZER, training_labels
from eventimpact.llm.secret_scan import redact_secrets
from eventimpact.llm.toxicity import drop_toxic, train_toxicity_model
from eventimpact.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the ``labels`` table in ``sf_dir`` and drop the documents it flags."""
    return drop_toxic(docs, train_toxicity_model(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by id and keep the first document of each cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, without dropping any documents."""
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids`` and ``n_tokens``, and whether the ids decode to the original text."""
    codec = BytePairCodec(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    tokenized_df = codec.encode(docs.select("doc_id", "text"), decode_back=True)
    return tokenized_df.selectExpr(
        "doc_id",
        "token_ids",
        "n_tokens",
        "decoded = coalesce(text, '') AS decodes_back",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", hide_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
