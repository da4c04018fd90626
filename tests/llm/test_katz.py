import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from probewatch.llm.katz import (
    KatzModel,
    KatzSettings,
    fit_and_score,
    good_turing_counts,
)
from probewatch.llm.queries import language_model_scores
from probewatch.storage.store import Store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    nulls_last_key,
    add_conflicting_columns,
    tokenize,
)
from tests.support.cost import shuffling_at_most

END_TOKEN = " "


def generate_skewed_text(seed: int, n_words: int) -> str:
    """Generate text with heavy-tailed word frequencies, where a word often predicts the next."""
    rng, word_id, words = random.Random(seed), 1, []
    for _ in range(n_words):
        word_id = word_id + 1 if rng.random() < 0.5 else int(rng.paretovariate(0.6))
        words.append(f"W{word_id}")
    return " ".join(words)


def build_reference_model(texts, settings):
    """Fit an in-memory Katz model and return a function giving P(last token | context)."""
    counts = Counter()
    counts_by_context = defaultdict(dict)
    for text in texts:
        for ngram in ngrams(text, settings.order):
            counts.update(ngram[start:] for start in range(len(ngram)))
    for ngram, count in counts.items():
        counts_by_context[ngram[:-1]][ngram] = count
    count_of_counts = Counter((len(ngram), count) for ngram, count in counts.items())

    @cache
    def discounted_probs(context):
        order = len(context) + 1
        total = sum(counts_by_context[context].values())
        discounted_counts = good_turing_counts(
            [count_of_counts[order, count] for count in range(7)]
        )
        return {
            ngram: (discounted_counts[count] if count <= 5 else count - 0.1) / total
            for ngram, count in counts_by_context[context].items()
            if count >= settings.min_count(order)
        }

    @cache
    def backoff_weight(context):
        lower_order_mass = (
            sum(probability(ngram[1:]) for ngram in discounted_probs(context))
            if context
            else 0
        )
        return (1 - sum(discounted_probs(context).values())) / (1 - lower_order_mass)

    def probability(ngram):
        if not ngram:
            return 1
        return discounted_probs(ngram[:-1]).get(ngram) or backoff_weight(
            ngram[:-1]
        ) * probability(ngram[1:])

    return probability


def ngrams(text, order):
    tokens = (END_TOKEN, *tokenize(text), END_TOKEN)
    return [tokens[max(0, end - order) : end] for end in range(2, len(tokens) + 1)]


def test_good_turing_total_discount_equals_singleton_count():
    frequencies = [0, 1000, 300, 140, 80, 50, 35]
    discounted = good_turing_counts(frequencies)
    assert discounted[1] == pytest.approx((0.6 - 0.21) / 0.79)
    total_discount = sum(
        n * (count - adjusted)
        for count, (n, adjusted) in enumerate(zip(frequencies, discounted))
    )
    assert total_discount == pytest.approx(1000)
    assert good_turing_counts([0, 0, 9, 0]) == [0, 0.5, 1.5]


@pytest.mark.parametrize(
    "order, keep_singletons", [(1, False), (3, False), (4, True), (2, False)]
)
def test_scores_match_normalized_reference_model(
    spark, tmp_path, order, keep_singletons
):
    settings = KatzSettings(order, 5, keep_singletons, block_bytes=6_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_skewed_text(i, 3 * i) for i in range(60)),
        generate_skewed_text(0, 20_000),
    ]
    rows = [*enumerate(texts), (31, texts[31]), (None, "w1 w2 never")]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "score", "rows", "block", "learned_from"
    )
    model, scores_df = fit_and_score(
        docs_df, col("doc_id") % 4 > 0, str(tmp_path), settings
    )

    train_texts = [text for doc_id, text in rows if (doc_id or 0) % 4]
    probability = build_reference_model(train_texts, settings)
    counts = Counter(
        token for text in train_texts for token in (*tokenize(text), END_TOKEN)
    )
    for context in [
        (END_TOKEN,),
        ("w1", "w2", "w3"),
        ("w2", "w1", "w9"),
        ("w1", "never", "w1"),
    ]:
        continuations = ((*context, token)[-order:] for token in (*counts, "unknown"))
        assert sum(map(probability, continuations)) == pytest.approx(1, abs=1e-12)

    assert model.statistics.tokens == counts.total()
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    result_rows, rows = (
        sorted(records, key=lambda r: nulls_last_key(r[0]))
        for records in (scores_df.collect(), rows)
    )
    for row, (doc_id, text) in zip(result_rows, rows, strict=True):
        tokens = [*tokenize(text), END_TOKEN]
        n_in_vocab = sum(token in counts for token in tokens)
        assert row[:4] == (doc_id, bool((doc_id or 0) % 4), len(tokens), n_in_vocab)
        base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        score = sum(math.log10(probability(ngram)) for ngram in ngrams(text, order))
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, score), rel=1e-9
        )


def test_query_uses_discounted_counts_for_singleton_trigrams(spark, tmp_path):
    texts = [generate_skewed_text(i, 60) for i in range(30)]
    create_documents_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_rows = language_model_scores(spark, str(tmp_path)).collect()
    train_texts = [texts[row.doc_id] for row in result_rows if not row.held_out]
    assert 0 < len(train_texts) < len(result_rows) == len(texts)
    probability = build_reference_model(train_texts, KatzSettings(keep_singletons=True))
    for row in result_rows:
        score = sum(
            math.log10(probability(ngram)) for ngram in ngrams(texts[row.doc_id], 3)
        )
        assert row.score == pytest.approx(score, rel=1e-9)


def test_partitioning_and_hot_bigrams_do_not_affect_scores(spark, tmp_path):
    settings = KatzSettings(part_tokens=3_000, max_parts=3)
    texts = [generate_skewed_text(i, 300) for i in range(30)]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    model, scores_df = fit_and_score(
        docs_df, col("doc_id") < 24, str(tmp_path), settings
    )
    probability = build_reference_model(texts[:24], settings)
    expected = [
        sum(math.log10(probability(ngram)) for ngram in ngrams(text, 3))
        for text in texts
    ]
    for result_df in (scores_df, model.score(docs_df)):
        assert [row.score for row in sorted(result_df.collect())] == pytest.approx(
            expected, rel=1e-9
        )
    trigrams = {
        ngram for text in texts[:24] for ngram in ngrams(text, 3) if len(ngram) == 3
    }
    stored_probs = sorted(row.probability for row in model.ngrams(3).collect())
    assert stored_probs == pytest.approx(sorted(map(probability, trigrams)))


def test_fit_and_score_shuffles_at_most_three_rows_per_token(spark, tmp_path):
    # Use random words so that nearly every trigram is unique.
    rng = random.Random(0)
    texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(500)) for _ in range(40)]
    with shuffling_at_most(spark, 3 * 500 * 40):
        fit_and_score(
            create_documents_df(spark, list(enumerate(texts))),
            col("doc_id") > 3,
            str(tmp_path),
        )


def test_fit_and_score_does_not_shuffle_one_row_per_token(spark, tmp_path):
    # Use random words so that nearly every trigram is unique.
    rng = random.Random(0)
    texts = [
        " ".join(f"w{rng.randrange(300)}" for _ in range(2_000)) for _ in range(40)
    ]
    with shuffling_at_most(spark, 2_000 * 40 / 10):
        fit_and_score(
            create_documents_df(spark, list(enumerate(texts))),
            col("doc_id") > 3,
            str(tmp_path),
        )


@pytest.mark.parametrize("order, keep_singletons", [(2, True), (4, False)])
def test_distributing_words_across_groups_does_not_affect_scores(
    spark, tmp_path, order, keep_singletons
):
    settings = KatzSettings(
        order, 5, keep_singletons, part_tokens=9_000, group_tokens=800
    )
    # Repeat in-vocabulary and out-of-vocabulary words to create hot bigrams unseen in training.
    texts = [
        *(generate_skewed_text(i, 300) for i in range(30)),
        None,
        "never " * 300,
        "w9 w7 " * 300,
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    model, scores_df = fit_and_score(
        docs_df, col("doc_id") < 24, str(tmp_path), settings
    )
    probability = build_reference_model(texts[:24], settings)
    expected = [
        sum(map(math.log10, map(probability, ngrams(text, order)))) for text in texts
    ]
    assert [row.score for row in sorted(scores_df.collect())] == pytest.approx(
        expected, rel=1e-9
    )
    counts = Counter(ngram for text in texts[:24] for ngram in ngrams(text, order))
    max_order_ngrams = [ngram for ngram in counts if len(ngram) == order]
    retained_ngrams = (
        ngram
        for ngram in max_order_ngrams
        if counts[ngram] >= settings.min_count(order)
    )
    stored_probs = sorted(row.probability for row in model.ngrams(order).collect())
    assert stored_probs == pytest.approx(sorted(map(probability, retained_ngrams)))
    contexts_df = Store(spark, str(tmp_path)).read(f"contexts_{order}")
    assert contexts_df.count() == len({ngram[:-1] for ngram in max_order_ngrams})


def test_frequent_phrase_join_does_not_shuffle_one_row_per_token(new_session, tmp_path):
    spark = new_session({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Generate skewed texts in which one bigram accounts for half of all tokens.
    randrange = random.Random(0).randrange
    texts = [
        " ".join(f"of the w{randrange(300)} w{randrange(300)}" for _ in range(500))
        for _ in range(40)
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    settings = KatzSettings(group_tokens=40_000)
    with shuffling_at_most(spark, 2_000 * 40 / 10):
        _, scores_df = fit_and_score(
            docs_df, col("doc_id") < 2, str(tmp_path), settings
        )
    probability = build_reference_model(texts[:2], settings)
    expected = [
        sum(map(math.log10, map(probability, ngrams(text, 3)))) for text in texts
    ]
    assert [row.score for row in sorted(scores_df.collect())] == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize("order, keep_singletons", [(3, True), (5, False)])
def test_hot_ngrams_of_any_order_are_fully_aggregated_and_stored_once(
    spark, tmp_path, order, keep_singletons
):
    settings = KatzSettings(
        order, 5, keep_singletons, part_tokens=4_000, group_tokens=200
    )
    # Of the repeated n-grams, some are frequent in training, one occurs twice and one is unseen.
    train_texts = [
        *(generate_skewed_text(i, 40) for i in range(80)),
        *["w1 w2 w3 w4 w5 w6"] * 70,
        "a a a a",
    ]
    texts = [
        *train_texts,
        *(generate_skewed_text(-i, 40) for i in range(80, 110)),
        "a " * 200,
        *[None] * 60,
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    train_filter = col("doc_id") < len(train_texts)
    model, scores_df = fit_and_score(docs_df, train_filter, str(tmp_path), settings)
    probability = build_reference_model(train_texts, settings)
    expected = [
        sum(map(math.log10, map(probability, ngrams(text, order)))) for text in texts
    ]
    for result_df in (scores_df, model.score(docs_df)):
        assert [row.score for row in sorted(result_df.collect())] == pytest.approx(
            expected, rel=1e-9
        )
    read_table = Store(spark, str(tmp_path)).read
    for n in range(2, order + 1):
        counts = Counter(
            ngram
            for text in train_texts
            for ngram in ngrams(text, n)
            if len(ngram) == n
        )
        retained_counts = sorted(
            count for count in counts.values() if count >= settings.min_count(n)
        )
        assert (
            sorted(row["count"] for row in read_table(f"ngrams_{n}").collect())
            == retained_counts
        )
        assert read_table(f"contexts_{n}").count() == len(
            {ngram[:-1] for ngram in counts}
        )


def test_saved_model_has_one_row_per_ngram(spark, tmp_path):
    fit_and_score(
        create_documents_df(spark, [(1, "a b a b")]),
        lit(True),
        str(tmp_path),
        KatzSettings(2),
    )
    bigrams_df = (
        Store(spark, str(tmp_path)).read("ngrams_2").select("count", "probability")
    )
    assert sorted(row["count"] for row in bigrams_df.collect()) == [1, 1, 1, 2]
    assert bigrams_df.filter("count = 2").first().probability == pytest.approx(1.5 / 2)


def test_saved_model_scores_unseen_text_higher_than_its_reverse(spark, tmp_path):
    train_df = create_documents_df(
        spark, [(i, generate_skewed_text(i, 300)) for i in range(40)]
    )
    fit_and_score(train_df, lit(True), str(tmp_path), KatzSettings(order=2))
    text = generate_skewed_text(99, 300)
    held_out_df = create_documents_df(
        spark, [(0, text), (1, " ".join(reversed(text.split())))]
    )
    original_row, reversed_row = (
        KatzModel(spark, str(tmp_path)).score(held_out_df).orderBy("doc_id").collect()
    )
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.score > original_row.base_score > reversed_row.score


@pytest.mark.parametrize("rows", [[], [(1, "a b")]])
def test_empty_training_set(spark, tmp_path, rows):
    _, scores_df = fit_and_score(
        create_documents_df(spark, rows), lit(False), str(tmp_path)
    )
    assert scores_df.collect() == [(1, False, 3, 0, 0.0, 0.0)] * len(rows)
