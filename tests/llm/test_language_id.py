import numpy as np
import pytest

from rollbook.llm import language_id
from rollbook.llm.ftrl import Example, FtrlOptimiser, fit_temperature, softmax
from rollbook.llm.language_id import (
    fit_language_classifier,
    identify_languages,
    filter_by_language_score,
    count_ngrams,
    tf_idf,
)
from tests.compare import rows
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text

LANGUAGES = ["en", "en", "en", *SYLLABLES]
LABELLED_ROWS = [
    (n, generate_text(40, n, lang), lang) for n, lang in enumerate(LANGUAGES * 30)
]


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_language_classifier(documents(spark, LABELLED_ROWS), max_examples=60)


def test_predicts_language_of_unseen_texts_ignoring_labels(spark, classifier):
    unseen_rows = [
        (n, generate_text(8, -n, lang).upper(), "xx")
        for n, lang in enumerate(LANGUAGES * 9, 1)
    ]
    predictions_df = identify_languages(documents(spark, unseen_rows), classifier)
    assert [
        lang for _, lang in rows(predictions_df, "doc_id", "lang_pred")
    ] == LANGUAGES * 9


def test_trains_for_three_epochs(spark):
    records = [
        (n, generate_text(40, n, lang), lang)
        for n, lang in enumerate(sorted(SYLLABLES))
    ]
    model = fit_language_classifier(documents(spark, records))
    examples = [Example(*tf_idf(text, model.idf), label) for label, text, _ in records]
    assert np.allclose(
        model.weights,
        FtrlOptimiser().fit(examples * 3, *model.weights.shape),
        atol=1e-6,
    )


def test_training_ignores_partitioning_and_rows_without_labels_or_letters(
    spark, classifier, scattered
):
    ignored_rows = [*EDGE_CASE_ROWS, (500, None, "fr"), (501, "12 ?", "fr")]
    retrained = fit_language_classifier(
        documents(spark, LABELLED_ROWS + ignored_rows, 5), max_examples=60
    )
    assert (
        retrained.languages == ("de", "en", "es")
        and retrained.temperature == classifier.temperature
    )
    assert (retrained.weights == classifier.weights).all() and (
        retrained.idf == classifier.idf
    ).all()


def test_texts_without_letters_are_undetermined_and_filtered_out(
    spark, classifier, scattered
):
    docs = documents(spark, EDGE_CASE_ROWS)
    predictions = rows(
        identify_languages(docs, classifier), "doc_id", "lang_pred", "score"
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) and predictions[1][1] == "en"
    assert [n for n, lang, _ in predictions if lang == "und"] == [
        1000,
        1001,
        1002,
        1004,
    ]
    assert all(
        score == 0 if lang == "und" else 1 / 3 <= score <= 1
        for _, lang, score in predictions
    )
    filtered_df = filter_by_language_score(docs, classifier, min_score=0.6)
    assert filtered_df.dtypes == docs.dtypes
    assert rows(filtered_df, "doc_id") == [
        (n,) for n, _, score in predictions if score >= 0.6
    ]


@pytest.mark.parametrize(
    "records, guess", [([], ("und", 0)), ([(1, "ab", "en")] * 9, ("en", 1))]
)
def test_handles_empty_or_single_language_training_data(spark, records, guess):
    model = fit_language_classifier(documents(spark, records))
    assert model.predict("some text") == guess
    assert rows(identify_languages(documents(spark, []), model)) == []


@pytest.mark.parametrize("window", [1, 3, 50, 51])
def test_ngram_counts_are_independent_of_window_size(monkeypatch, window):
    text = generate_text(100, 1, "de")
    expected = count_ngrams(text)
    monkeypatch.setattr(language_id, "_WINDOW_CHARS", window)
    assert np.array_equal(count_ngrams(text), expected)
    assert expected[1].sum() == sum(len(text) + 3 - n for n in (1, 2, 3, 4))


def test_l1_penalty_zeroes_uninformative_features():
    rng = np.random.default_rng(1)
    ones = np.ones(2, np.float32)
    examples = [
        Example(np.array([n % 2, rng.integers(2, 99)]), ones, n % 2) for n in range(400)
    ]
    assert FtrlOptimiser(l1=0).fit(examples, 99, 2).any(axis=1).mean() > 0.9
    weights = FtrlOptimiser(l1=1.0).fit(examples, 99, 2)
    assert weights[:2].argmax(axis=1).tolist() == [0, 1] and not weights[2:].any()


@pytest.mark.parametrize("exaggeration", [0.25, 3])
def test_fit_temperature_recovers_logit_scale(exaggeration):
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, (20_000, 3))
    labels = rng.multinomial(1, softmax(logits)).argmax(axis=1)
    assert fit_temperature(logits * exaggeration, labels) == pytest.approx(
        exaggeration, rel=0.03
    )
