import corpus_pipeline
from tests.comparing import to_indexed_pandas
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_random_text, table
from volute.sources.folders import materialize


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_rows = [
        (n, generate_random_text(100, n), "en", "ab"[n % 2]) for n in range(40)
    ]
    # Dummy password, used only in this test.
    secret_row = (
        40,
        f"{generate_random_text(100, 40)} password=hunter2hunter2",
        "en",
        "a",
    )
    rows_to_drop = [
        (41, "too short", "en", "a"),
        (42, f"{clean_rows[0][1]} more", "en", "a"),
        clean_rows[2],
        (43, None, None, None),
    ]
    table(
        spark, [*clean_rows, secret_row, *rows_to_drop], ["kept", "copies"]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    actual = to_indexed_pandas(corpus_pipeline.run(spark, str(tmp_path)))
    copy_counts = actual.doc_id.value_counts()
    assert set(copy_counts.index) <= set(range(41))
    assert set(copy_counts[copy_counts.index % 2 == 0]) == {2}
    assert abs((actual.source == "b").sum() - 19.5) <= 1
    assert actual.round_trips.all()
    masked_row = corpus_pipeline.encode_tokens(
        spark, documents(spark, [f"{generate_random_text(100, 40)} [REDACTED]"]), ""
    ).first()
    assert (
        actual[actual.doc_id == 40].token_ids.iloc[0].tolist() == masked_row.token_ids
    )


def test_stages_handle_edge_cases_and_preserve_schema(spark):
    docs = materialize(
        table(
            spark,
            [
                (n % 5 or None, text, None, None)
                for n, text in enumerate(EDGE_CASE_TEXTS)
            ]
            * 2,
        )
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, "")
        assert result_df.dtypes == docs.dtypes
        assert set(to_indexed_pandas(result_df).text) <= set(EDGE_CASE_TEXTS)
    assert to_indexed_pandas(
        corpus_pipeline.encode_tokens(spark, docs, "")
    ).round_trips.all()


def test_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
