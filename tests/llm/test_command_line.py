import os

from tests.comparing import to_indexed_pandas
from volute.cli import build_parser, main
from volute.llm.__main__ import CORPUS


def test_help_lists_one_job_per_operator():
    assert len(CORPUS.jobs.keys() & build_parser(CORPUS).format_help().split()) == 10


def test_job_writes_result_to_parquet(spark, corpus_dir, corpus, tmp_path):
    options = [
        "--tokenizer-dir",
        os.environ["TOKENIZER_DIR"],
        "--result",
        f"{tmp_path}/counts",
    ]
    main(["document_token_counts", corpus_dir, *options], spark, CORPUS)
    counts = to_indexed_pandas(spark.read.parquet(f"{tmp_path}/counts"), "doc_id")
    assert counts.n_bytes.tolist() == [
        len(text.encode()) for text in corpus.text.fillna("")
    ]
