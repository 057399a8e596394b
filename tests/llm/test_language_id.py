import pytest

from tests.comparing import to_indexed_pandas
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_fold,
    get_executed_plan,
    generate_random_text,
    table,
)
from volute.llm.language_id import fit_language_model, identify_languages
from volute.llm.queries import document_languages

# Synthetic languages, distinguished by their alphabets.
LETTERS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгдежз"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, generate_random_text(3_000, 1, alphabet), lang, None)
        for lang, alphabet in LETTERS.items()
    ]
    invalid_rows = [
        (1, "abc", None, None),
        (2, None, "dd", None),
        (3, "12 € 3", "ee", None),
    ]
    return fit_language_model(table(spark, rows + invalid_rows))


def test_predicts_language_of_held_out_documents(spark, corpus_dir, corpus):
    actual = to_indexed_pandas(document_languages(spark, corpus_dir), "doc_id")
    assert actual.held_out.tolist() == [
        get_fold(doc_id, 3) == 1 for doc_id in corpus.index
    ]
    assert (actual.lang_pred == corpus.lang)[actual.held_out].mean() > 0.98
    assert actual.score.between(0, 1).all()


def test_estimates_language_proportions_in_multilingual_documents(spark, model):
    mixtures = [
        {"aa": 700, "bb": 300},
        {"cc": 500, "bb": 300, "aa": 200},
        {"bb": 1_000},
    ]
    texts = [
        " ".join(
            generate_random_text(n, 2, LETTERS[lang]) for lang, n in mixture.items()
        )
        for mixture in mixtures
    ]
    for row, mixture in zip(
        collect_sorted_by_id(identify_languages(documents(spark, texts), model)),
        mixtures,
    ):
        assert row["languages"] == list(mixture)
        assert row["proportions"] == pytest.approx(
            [n / 1_000 for n in mixture.values()], abs=0.02
        )


def test_penalty_suppresses_language_of_single_foreign_word(spark, model):
    docs = documents(
        spark,
        [
            f"{generate_random_text(200, 3, LETTERS['aa'])} {generate_random_text(1, 3, LETTERS['cc'])}"
        ],
    )
    assert identify_languages(docs, model).first().languages == ["aa"]
    assert identify_languages(docs, model, penalty=0).first().languages == ["aa", "cc"]


def test_handles_edge_case_rows_without_shuffle(spark, model):
    assert model.languages == list(LETTERS)
    texts = [*EDGE_CASE_TEXTS, "12 € 😀"]
    actual = collect_sorted_by_id(
        identify_languages(
            documents(spark, texts, ["score", "Result", "languages"]), model
        )
    )
    assert [row["lang_pred"] == "und" for row in actual] == [
        not any(map(str.isalpha, text or "")) for text in texts
    ]
    assert all(0 <= row["score"] <= 1 and row["Result"] == "junk" for row in actual)
    assert (actual[0]["score"], actual[0]["languages"], actual[4]["score"]) == (
        0,
        [],
        actual[5]["score"],
    )
    assert "Exchange" not in get_executed_plan(
        identify_languages(spark.range(1).selectExpr("'a' AS text"), model)
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(documents(spark, []), model).count() == 0
    empty_model = fit_language_model(documents(spark, []))
    assert (
        identify_languages(documents(spark, ["word"]), empty_model).first().lang_pred
        == "und"
    )
