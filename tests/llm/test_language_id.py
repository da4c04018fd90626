from itertools import product

import numpy as np
import pytest

from probewatch.llm.language_id import (
    CrfSettings,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from probewatch.llm.support.crf import forward_backward
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    generate_text,
    to_row_multiset,
    add_conflicting_columns,
)

SETTINGS = CrfSettings(sample_documents=90)
LABELLED_DOCUMENTS = [
    *(
        (None, generate_text(seed, 80, lang), lang)
        for lang in SYLLABLES
        for seed in range(60)
    ),
    *[(None, generate_text(0, 80), "ka")] * 200,
    (None, None, "xx"),
    (None, "123", "xx"),
    (None, "unlabelled", None),
]


@pytest.fixture(scope="module")
def model(application):
    return fit_language_model(
        create_documents_df(application, LABELLED_DOCUMENTS, "lang string"), SETTINGS
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(2)
    scores = rng.normal(size=(5, 3))
    transitions = rng.normal(size=(3, 3))
    sequences = [[0, 4], [1], [2, 2, 3, 0], [3, 1]]
    marginals = []
    transition_counts = np.zeros((3, 3))
    for sequence in sequences:
        paths = np.array(list(product(range(3), repeat=len(sequence))))
        label_pairs = paths[:, :-1], paths[:, 1:]
        path_probs = np.exp(
            scores[sequence, paths].sum(axis=1) + transitions[label_pairs].sum(axis=1)
        )
        path_probs /= path_probs.sum()
        marginals += [np.bincount(labels, path_probs) for labels in paths.T]
        np.add.at(transition_counts, label_pairs, path_probs[:, None])
    lengths = np.array([len(sequence) for sequence in sequences])
    actual = forward_backward(scores, np.concatenate(sequences), lengths, transitions)
    np.testing.assert_allclose(actual[0], marginals)
    np.testing.assert_allclose(actual[1], transition_counts)


@pytest.mark.parametrize("stickiness", [0, 3, 12])
def test_long_sequences_match_sequential_forward_backward(stickiness):
    rng = np.random.default_rng(3)
    scores = rng.normal(size=(40, 3)) / 50
    transitions = rng.normal(size=(3, 3)) + stickiness * np.eye(3)
    lengths = np.array([0, 1_700, 1, 0, 249, 900, 0])
    tokens = rng.integers(40, size=lengths.sum())

    def forward_pass(emissions, potentials):
        messages = np.ones_like(emissions)
        for i in range(1, len(emissions)):
            message = messages[i - 1] * emissions[i - 1] @ potentials
            messages[i] = message / message.sum()
        return messages

    potentials = np.exp(transitions)
    sequences = np.split(np.exp(scores[tokens]), lengths.cumsum())
    joint = np.concatenate(
        [
            forward_pass(e, potentials) * e * forward_pass(e[::-1], potentials.T)[::-1]
            for e in sequences
        ]
    )
    marginals, transition_counts = forward_backward(
        scores, tokens, lengths, transitions
    )
    np.testing.assert_allclose(
        marginals, joint / joint.sum(axis=1, keepdims=True), atol=1e-11
    )
    assert transition_counts.sum() == pytest.approx(
        lengths.sum() - np.count_nonzero(lengths)
    )


def test_identifies_language_of_held_out_texts(spark, model):
    rows = [
        (seed, generate_text(-seed, seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(1, 40)
    ]
    predictions = identify_languages(
        create_documents_df(spark, rows, "truth string"), model
    ).collect()
    assert all(
        row.lang_pred == row.truth and 0.5 < row.score <= 1 for row in predictions
    )
    assert model.languages == sorted(SYLLABLES)
    assert model.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_detects_code_switching_spans_and_predicts_dominant_language(spark, model):
    segments = [
        generate_text("a", 3_000, "zo"),
        generate_text("b", 6, "ka"),
        generate_text("c", 60_000, "ve"),
    ]
    text = " 😀 ".join(segments)
    (row,) = identify_languages(
        create_documents_df(spark, [(1, text)]), model
    ).collect()
    assert [span.lang for span in row.lang_spans] == ["zo", "ka", "ve"]
    assert [text[span.start : span.end] for span in row.lang_spans] == segments
    assert (row.lang_pred, row.score) == ("ve", pytest.approx(60 / 63, abs=0.01))


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (1, None), (None, ""), (2, "12 + 3 😀 — ×"), (3, "ЗОЛИ НАСТ")]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "score", "found", "lang"
    )
    assert to_row_multiset(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "found"
    ) == {
        (1, "und", "mine"): 2,
        (None, "und", "mine"): 1,
        (2, "und", "mine"): 1,
        (3, "zo", "mine"): 1,
    }


def test_filter_returns_rows_in_requested_languages_unchanged(spark, model):
    mixed_text = " ".join(generate_text(1, 30, lang) for lang in SYLLABLES)
    text_with_key = f"{generate_text(1, 9)} {'ver0' * 40}"
    rows = [
        (1, text_with_key),
        (2, generate_text(2, 9, "ve")),
        (3, mixed_text),
        (4, None),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "found", "score"
    )
    assert filter_by_language(docs_df, model).collect() == docs_df.take(2)
    assert filter_by_language(docs_df, model, ["ka"]).collect() == docs_df.take(1)


def test_model_is_independent_of_duplicates_row_order_and_partitioning(spark, model):
    distinct_df = create_documents_df(
        spark, sorted(set(LABELLED_DOCUMENTS), key=str), "lang string"
    ).repartition(5)
    np.testing.assert_array_equal(
        fit_language_model(distinct_df, SETTINGS).weights, model.weights
    )


def test_empty_input_or_training_set(spark, model):
    empty_df = create_documents_df(spark, [], "lang string")
    assert identify_languages(empty_df, model).collect() == []
    result_df = identify_languages(
        create_documents_df(spark, [(1, "kata")]), fit_language_model(empty_df)
    )
    assert result_df.collect() == [(1, "kata", "und", 0.0, [])]
