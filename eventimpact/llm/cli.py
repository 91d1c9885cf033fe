"""CLI for the corpus operators. Each command reads one Parquet table and writes to a new directory."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from eventimpact.llm.bpe import BytePairCodec
from eventimpact.llm.chat import format_chats
from eventimpact.llm.decontamination import (
    CONTAMINATION_THRESHOLD_PERCENT,
    WINDOW_WORDS,
    drop_contaminated,
)
from eventimpact.llm.html_extraction import (
    extract_main_text,
    generate_pseudo_labelled_pages,
    train_extractor,
)
from eventimpact.llm.language_model import score_documents, train_language_model
from eventimpact.llm.near_duplicates import drop_near_duplicates
from eventimpact.llm.quality import MIN_PROBABILITY, assess_quality, train_quality_model
from eventimpact.llm.secret_scan import PLACEHOLDER, redact_secrets
from eventimpact.llm.shingles import Similarity
from eventimpact.llm.token_files import write_token_files
from eventimpact.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    drop_toxic,
    train_toxicity_model,
)
from eventimpact.scratch import temporary_scratch
from eventimpact.session import build_session

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    spark = build_session()
    with temporary_scratch(spark):
        options.command(spark.read.parquet(options.input), options)


def _extract_text(pages: DataFrame, options: Options) -> None:
    """Replace the html of web pages by their main text."""
    labelled = (
        pages.sparkSession.read.parquet(options.labelled)
        if options.labelled
        else generate_pseudo_labelled_pages(pages)
    )
    extract_main_text(pages, train_extractor(labelled)).drop("html").write.parquet(
        options.output
    )


def _assess_quality(docs: DataFrame, options: Options) -> None:
    """Add each document's statistics and quality verdict."""
    model = train_quality_model(docs, docs.sparkSession.read.parquet(options.labels))
    assess_quality(docs, model, options.min_probability).write.parquet(options.output)


def _filter_toxic(docs: DataFrame, options: Options) -> None:
    """Drop toxic documents."""
    read_parquet = docs.sparkSession.read.parquet
    model = (
        train_toxicity_model(docs, read_parquet(options.labels))
        if options.labels
        else ToxicityModel()
    )
    drop_toxic(docs, model, options.toxic_from).write.parquet(options.output)


def _deduplicate(docs: DataFrame, options: Options) -> None:
    """Keep one document of each group of near duplicates."""
    drop_near_duplicates(
        docs, Similarity(options.shingle_words, options.percent)
    ).write.parquet(options.output)


def _decontaminate(docs: DataFrame, options: Options) -> None:
    """Drop the documents that leak a benchmark."""
    benchmark = docs.sparkSession.read.parquet(options.benchmark)
    drop_contaminated(
        docs, benchmark, options.window_words, options.percent
    ).write.parquet(options.output)


def _redact(docs: DataFrame, options: Options) -> None:
    """Replace the secrets in documents by a placeholder."""
    redact_secrets(docs, options.placeholder).write.parquet(options.output)


def _score(docs: DataFrame, options: Options) -> None:
    """Score documents by word and subword language models."""
    training_docs = (
        docs.sparkSession.read.parquet(options.train_on) if options.train_on else docs
    )
    score_documents(
        docs, train_language_model(training_docs, options.vocabulary)
    ).write.parquet(options.output)


def _format_chats(turns: DataFrame, options: Options) -> None:
    """Turn rows of chat turns into training texts with a loss mask."""
    format_chats(turns, loss_role=options.loss_role).write.parquet(options.output)


def _encode(docs: DataFrame, options: Options) -> None:
    """Replace each text by its byte-level BPE ids."""
    BytePairCodec(options.tokenizer).encode(docs).drop("text").write.parquet(
        options.output
    )


def _export_tokens(docs: DataFrame, options: Options) -> None:
    """Write binary token files for a trainer."""
    write_token_files(
        docs,
        options.output,
        options.tokenizer,
        options.end_id,
        whole_texts=options.whole_texts,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="eventimpact.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[DataFrame, Options], None]
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input", help="a Parquet file or a folder of them")
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    add_arg = add_command("extract", _extract_text)
    add_arg(
        "--labelled",
        help="table of html and main_blocks; without it the pages label themselves",
    )

    add_arg = add_command("judge", _assess_quality)
    add_arg("--labels", required=True, help="table of doc_id and quality (0 or 1)")
    add_arg("--min-probability", type=float, default=MIN_PROBABILITY)

    add_arg = add_command("detoxify", _filter_toxic)
    add_arg(
        "--labels",
        help="table of doc_id and toxic (0 or 1); without it only the built-in grammar is used",
    )
    add_arg("--toxic-from", type=float, default=TOXICITY_THRESHOLD)

    add_arg = add_command("deduplicate", _deduplicate)
    add_arg("--shingle-words", type=int, default=Similarity.shingle_words)
    add_arg(
        "--percent",
        type=int,
        default=Similarity.percent,
        help="the Jaccard similarity that links two documents",
    )

    add_arg = add_command("decontaminate", _decontaminate)
    add_arg("--benchmark", required=True, help="table of item_id and text")
    add_arg("--window-words", type=int, default=WINDOW_WORDS)
    add_arg(
        "--percent",
        type=int,
        default=CONTAMINATION_THRESHOLD_PERCENT,
        help="the share of hit words that drops a document",
    )

    add_arg = add_command("redact", _redact)
    add_arg("--placeholder", default=PLACEHOLDER)

    add_arg = add_command("score", _score)
    add_arg("--vocabulary", required=True, help="a SentencePiece model")
    add_arg("--train-on", help="table of the texts to learn from; by default the input")

    add_arg = add_command("format-chats", _format_chats)
    add_arg("--loss-role", default="assistant")

    add_arg = add_command("encode", _encode)
    add_arg("--tokenizer", required=True, help="a byte-level BPE tokenizer.json")

    add_arg = add_command("pack", _export_tokens)
    add_arg("--tokenizer", required=True, help="a tokenizer.json")
    add_arg("--end-id", type=int, required=True, help="the id that ends each document")
    add_arg(
        "--whole-texts",
        action="store_true",
        help="for a tokenizer whose tokens can span words",
    )
    return parser
