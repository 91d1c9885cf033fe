"""Queries that apply each operator to its full input table, with digests for comparing runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventimpact.llm.bpe import BytePairCodec
from eventimpact.llm.corpus import in_fold, read_table
from eventimpact.llm.decontamination import compute_benchmark_overlap
from eventimpact.llm.html_extraction import (
    extract_main_text,
    generate_pseudo_labelled_pages,
    train_extractor,
)
from eventimpact.llm.language_model import score_documents, train_language_model
from eventimpact.llm.near_duplicates import find_near_duplicate_groups
from eventimpact.llm.phrases import resolve_tokenizer_path
from eventimpact.llm.quality import assess_quality, train_quality_model
from eventimpact.llm.secret_layers import DETECTORS
from eventimpact.llm.secret_scan import scan_secrets
from eventimpact.llm.shingles import Similarity
from eventimpact.llm.token_files import read_token_files, write_token_files
from eventimpact.llm.toxicity import (
    TOXICITY_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)
from eventimpact.scratch import new_scratch_path

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
WORD_LEVEL_TOKENIZER = "word_bpe_49k.json"
SUBWORD_VOCABULARY = "piece_bpe_32k.model"


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the labels for training classifiers. A quarter of the labels is held out for evaluation."""
    return read_table(spark, sf_dir, "labels").filter(~_is_holdout_label())


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents at 85% similarity of three-word shingles, and flag the one to keep in each group."""
    groups = find_near_duplicate_groups(
        _read_document_texts(spark, sf_dir), Similarity(shingle_words=3, percent=85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts by kind and a digest of each document's plaintext secrets, plus the spans of all its secrets."""
    scanned = scan_secrets(_read_document_texts(spark, sf_dir), with_names=True)
    return scanned.withColumn(
        "plain", F.filter("secrets", lambda secret: F.size(secret.layers) == 0)
    ).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(plain, secret -> secret.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in DETECTORS
        ),
        F.sha2(_format_spans("plain"), 256).alias("base_sha256"),
        _format_spans("secrets").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the rules and classifier."""
    docs = _read_document_texts(spark, sf_dir)
    return assess_quality(
        docs, train_quality_model(docs, training_labels(spark, sf_dir))
    ).drop("text")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted class, and whether its label was held out of training."""
    docs = _read_document_texts(spark, sf_dir)
    scored = score_toxicity(
        docs, train_toxicity_model(docs, training_labels(spark, sf_dir))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_holdout_label().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark passages, the matched items, and a contamination flag."""
    return compute_benchmark_overlap(
        _read_document_texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents as token files, and read back each document's start offset, length and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(
        _read_document_texts(spark, sf_dir),
        output_dir,
        resolve_tokenizer_path(WORD_LEVEL_TOKENIZER),
        end_id=2,
    )
    stored_tokens = read_token_files(spark, output_dir, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under word and subword models trained on 80% of the documents."""
    docs = _read_document_texts(spark, sf_dir)
    is_holdout = in_fold(1, 5)
    scores = score_documents(
        docs,
        train_language_model(
            docs.filter(~is_holdout), resolve_tokenizer_path(SUBWORD_VOCABULARY)
        ),
    )
    return scores.select("doc_id", is_holdout.alias("held_out"), *scores.columns[1:])


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, removing boilerplate such as menus, adverts and comments."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(
        pages, train_extractor(generate_pseudo_labelled_pages(pages))
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token IDs and the decoded text."""
    codec = BytePairCodec(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    return codec.encode(
        _read_document_texts(spark, sf_dir), packed=True, decode_back=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _read_document_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _is_holdout_label() -> Column:
    return in_fold(2, 4)


def _format_spans(secrets_col: str) -> Column:
    return F.array_join(
        F.transform(
            secrets_col,
            lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
        ),
        ",",
    )
