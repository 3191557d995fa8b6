"""Test language identification on held-out documents and mixtures with known proportions."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from lapsewatch.llm import language
from tests.compare import collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    make_documents_table,
)


@pytest.fixture(scope="module")
def model(odd_docs):
    return language.fit_language_model(odd_docs)


def predict_languages(spark, model, texts) -> list:
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    return [
        row[1]
        for row in sorted(docs_df.select("doc_id", model.identify("text")).collect())
    ]


def test_predicts_language_of_held_out_documents(spark, market_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_parquet_rows(market_dir)}
    rows = language.document_languages(spark, market_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    is_held_out = [zlib.crc32(b"%d" % n) % 4 == 2 for n in range(40)]
    rows = [
        (n, generate_text(n, 30), "hidden" if held_out else "north")
        for n, held_out in enumerate(is_held_out)
    ]
    pq.write_table(make_documents_table(rows), tmp_path / "documents.parquet")
    predictions_df = language.document_languages(spark, str(tmp_path))
    assert {row.lang_pred for row in predictions_df.collect()} == {"north"}


def test_detects_languages_and_proportions_in_mixed_text(spark, model):
    mixtures = [
        {"south": 300},
        {"north": 210, "east": 90},
        {"east": 150, "south": 100, "north": 50},
        {"south": 30_000, "north": 20_000},
    ]
    texts = [
        " ".join(generate_text(7, n, lang) for lang, n in reversed(mix.items()))
        for mix in mixtures
    ]
    for mix, prediction in zip(mixtures, predict_languages(spark, model, texts)):
        shares = np.divide(list(mix.values()), sum(mix.values()))
        assert [part.lang for part in prediction.languages] == list(mix)
        assert np.allclose(
            [part.share for part in prediction.languages], shares, atol=0.02
        )
        assert (
            prediction.lang_pred == next(iter(mix))
            and abs(prediction.score - shares[0]) < 0.02
        )


def test_single_foreign_word_is_ignored_and_unknown_script_has_low_confidence(
    spark, model
):
    foreign_word, unknown_script = predict_languages(
        spark, model, [f"{generate_text(1, 200)} жура", "ለሐመ"]
    )
    assert foreign_word.languages == [("north", 1.0)]
    assert unknown_script.lang_pred in SYLLABLES and unknown_script.score < 0.5


def test_expectation_maximisation_converges_to_maximum_likelihood_weights():
    likelihoods = np.random.default_rng(0).random((2, 400)) ** 4
    grid = np.linspace(0, 1, 1_001)
    grid_scores = np.log(
        np.outer(grid, likelihoods[0]) + np.outer(1 - grid, likelihoods[1])
    ).sum(axis=1)
    weights, log_likelihood = language.estimate_mixture_weights(likelihoods)
    assert (
        abs(weights[0] - grid[grid_scores.argmax()]) < 0.005
        and log_likelihood > grid_scores.max() - 0.01
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(odd_docs, model):
    def has_letter(text):
        return any(map(str.isalpha, text or ""))

    predictions = odd_docs.select("text", model.identify("text")).collect()
    assert len(predictions) == len(make_edge_case_rows())
    for text, result in predictions:
        assert (
            result.lang_pred in SYLLABLES
            if has_letter(text)
            else result == ("und", 0.0, [])
        )
    with_letters = Counter(row for row in collect_rows(odd_docs) if has_letter(row[1]))
    assert (
        Counter(
            collect_rows(
                language.filter_by_language_score(odd_docs, model, min_score=0)
            )
        )
        == with_letters
    )
    rejected = with_letters - Counter(
        collect_rows(language.filter_by_language_score(odd_docs, model))
    )
    assert rejected and all(text in EDGE_CASE_TEXTS for _, text, *_ in rejected)


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(
    spark, odd_docs, no_docs
):
    empty_model = language.fit_language_model(no_docs)
    assert (
        predict_languages(spark, empty_model, ["some words", None])
        == [("und", 0.0, [])] * 2
    )
    assert (
        language.filter_by_language_score(odd_docs, empty_model).count()
        == len(make_edge_case_rows()) - 5
    )
    assert (
        language.fit_language_model(
            make_documents_df(spark, [(1, None, "x"), (2, "1", "y")])
        ).languages
        == []
    )


def test_fit_raises_when_labels_exceed_max_languages(spark):
    rows = [(n, "word", f"label{n}") for n in range(language.MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="languages"):
        language.fit_language_model(make_documents_df(spark, rows))
