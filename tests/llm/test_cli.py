"""End-to-end CLI tests, from web pages to token files. The pages, toxic text, credential and chat are synthetic."""

import pytest
from tokenizers import Tokenizer

from eventimpact.llm import cli
from eventimpact.llm.phrases import resolve_tokenizer_path
from eventimpact.llm.token_files import read_token_files
from tests.llm.texts import collect_by_id

CLEAN = (
    "The council met on Tuesday and agreed to repair the old bridge before the winter."
)
QUESTION = "Which river runs under the old bridge?"
ARTICLES = [
    CLEAN,
    CLEAN,
    "You stupid idiot, I will kill you.",
    QUESTION,
    "Set password=not-a-real-one to begin.",
]


@pytest.fixture
def run(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command, source, *options):
        cli.main([command, str(tmp_path / source), str(tmp_path / command), *options])
        return str(tmp_path / command)

    return run_command


@pytest.fixture
def write(spark, tmp_path):
    def write_table(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            str(tmp_path / name)
        )
        return str(tmp_path / name)

    return write_table


def test_pipeline_converts_pages_to_token_files(spark, run, write):
    pages = [
        (n, n, f"<nav>Home</nav><article><p>{text}</article>")
        for n, text in enumerate(ARTICLES)
    ]
    write("pages", pages, "page_id bigint, doc_id bigint, html string")
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    run("extract", "pages")
    run("detoxify", "extract")
    run("deduplicate", "detoxify")
    run(
        "decontaminate",
        "deduplicate",
        "--benchmark",
        write("benchmark", [(0, QUESTION)], "item_id int, text string"),
    )
    run("redact", "decontaminate", "--placeholder=X")
    packed_df = read_token_files(
        spark, run("pack", "redact", "--tokenizer", tokenizer_path, "--end-id=7")
    )
    encoded_df = spark.read.parquet(
        run("encode", "redact", "--tokenizer", tokenizer_path)
    )

    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = {
        0: reference_tokenizer.encode(CLEAN).ids,
        4: reference_tokenizer.encode("Set password=X to begin.").ids,
    }
    assert {
        doc_id: row.token_ids for doc_id, row in collect_by_id(encoded_df).items()
    } == expected
    assert {
        doc_id: row.token_ids[:-1] for doc_id, row in collect_by_id(packed_df).items()
    } == expected


def test_judge_score_and_format_chats_commands(spark, run, write):
    docs_path = write(
        "docs",
        [(0, CLEAN, 1), (1, "buy buy buy", 0)],
        "doc_id bigint, text string, quality int",
    )
    verdicts = collect_by_id(
        spark.read.parquet(
            run("judge", "docs", "--labels", docs_path, "--min-probability=0")
        )
    )
    assert [verdicts[0].kept, verdicts[1].kept] == [True, False]

    scores = collect_by_id(
        spark.read.parquet(
            run(
                "score",
                "docs",
                "--vocabulary",
                resolve_tokenizer_path("piece_bpe_32k.model"),
            )
        )
    )
    assert scores[0].score < scores[1].score < 0

    write(
        "turns",
        [(1, 0, "user", "Hi"), (1, 1, "bot", "Hello")],
        "conv_id int, turn int, role string, text string",
    )
    (chat,) = spark.read.parquet(
        run("format-chats", "turns", "--loss-role=bot")
    ).collect()
    assert [chat.text[start:end] for start, end in chat.loss_spans] == ["Hello"]
