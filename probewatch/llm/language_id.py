"""Word-level language identification with support for code-switched text.

A linear-chain conditional random field (CRF) scores each word by its prefixes, suffixes, character
n-grams and lexicon membership, and learns transition weights between languages. Forward-backward
over the whole text gives every word a marginal probability per language, and the text is assigned
the language with the highest mean.

Each document has a single label, so code-switched training text is synthesized by interleaving
segments from a bounded sample. Fitting on that sample is the only step that is not distributed.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    map_from_arrays,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from probewatch.llm.support.arrays import (
    to_list_array,
    mix64,
    segment_offsets,
    owners,
    segment_positions,
)
from probewatch.llm.support.crf import Features, fit_crf, forward_backward
from probewatch.llm.support.frames import AliasedInput
from probewatch.llm.support.words import (
    Words,
    code_points,
    decode_texts,
    slice_by_bytes,
    build_word_byte_table,
)

UNDETERMINED = "und"

# Digits are word characters, so a key or hash counts as one word rather than one per run of letters.
_WORD_BYTES = build_word_byte_table(rb"[a-z0-9\x80-\xFF]")
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_MEAN_SEGMENT_WORDS = 16
_PIECE_BYTES = 2_000_000
_PREDICTION_TYPE = (
    "struct<lang: string, score: double, "
    "spans: array<struct<start: bigint, end: bigint, lang: string>>>"
)


@dataclass(frozen=True)
class CrfSettings:
    """Sampling options and CRF hyperparameters.

    Attributes:
        sample_documents: Maximum number of labelled documents to train on. Half are allocated
            evenly across languages, and half in proportion to language frequency.
        sample_chars: Length of the passage sampled from each document.
        feature_bits: Affixes and n-grams are hashed to 2 ** feature_bits weights per language.
        epochs: Number of training passes over the sample.
    """

    sample_documents: int = 2_000
    sample_chars: int = 400
    feature_bits: int = 16
    epochs: int = 30


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model, whose size is bounded by its settings.

    Attributes:
        lexicon: Maps each word to the languages where it occurs in at least two sampled documents.
    """

    languages: Sequence[str]
    lexicon: Mapping[str, Sequence[int]]
    weights: np.ndarray
    transitions: np.ndarray
    settings: CrfSettings

    def predict(self, text_col: str) -> Column:
        """Predict a struct of `lang`, `score` and `spans` per text; see `identify_languages`."""

        @arrow_udf(_PREDICTION_TYPE)
        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._label(texts[chunk])
                    for chunk in slice_by_bytes(texts, _PIECE_BYTES)
                ]
            )

        return predict_batch(text_col)

    def _label(self, texts: pa.Array) -> pa.StructArray:
        words = _AlphabeticWords(
            texts if self.languages else pa.nulls(len(texts), pa.string())
        )
        scores = _extract_features(words.distinct, self.lexicon, self.settings).scores(
            self.weights
        )
        marginals, _ = forward_backward(
            scores, words.tokens, words.counts, self.transitions
        )

        label_names = pa.array([*self.languages, UNDETERMINED], pa.string())
        marginal_sums = np.stack(
            [np.bincount(words.text, probs, len(texts)) for probs in marginals.T]
        )
        predicted_labels = np.where(
            words.counts > 0, marginal_sums.argmax(axis=0), len(self.languages)
        )
        score = np.minimum(marginal_sums.max(axis=0) / np.maximum(words.counts, 1), 1)
        spans = words.spans(marginals.argmax(axis=1), label_names)
        return pa.StructArray.from_arrays(
            [label_names.take(predicted_labels), score, spans],
            ["lang", "score", "spans"],
        )


def fit_language_model(
    labelled_df: DataFrame, settings: CrfSettings = CrfSettings()
) -> LanguageModel:
    """Fit a model on `text` and `lang`, ignoring rows with no label or no letters.

    The sample depends only on the distinct texts and their labels, so training is deterministic
    and duplicates carry no extra weight.
    """
    sample = _sample_training_texts(labelled_df, settings)
    languages = sorted({lang for lang, _ in sample})
    text_labels = np.array([languages.index(lang) for lang, _ in sample], np.int64)
    words = _AlphabeticWords(pa.array([passage for _, passage in sample], pa.string()))
    labels = text_labels[words.text]

    occurrences = set(zip(words.tokens.tolist(), labels.tolist(), words.text.tolist()))
    lexicon = defaultdict(list)
    for (word_id, label), doc_frequency in sorted(
        Counter(entry[:2] for entry in occurrences).items()
    ):
        if doc_frequency > 1:
            lexicon[words.distinct[word_id]].append(label)

    permutation = _interleave_segments(words.counts)
    weights, transitions = fit_crf(
        _extract_features(words.distinct, lexicon, settings),
        words.tokens[permutation],
        labels[permutation],
        np.array([len(permutation)]),
        shape=(max(len(languages), 1), 2**settings.feature_bits + len(languages)),
        epochs=settings.epochs,
    )
    return LanguageModel(languages, dict(lexicon), weights, transitions, settings)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `lang_spans`, based only on each row's full `text`.

    `score` is the expected fraction of words in `lang_pred`. Ties are broken by language name.
    `lang_spans` lists the single-language spans: `start`, `end` (in code points, exclusive) and
    `lang`. A text that is null or has no letters is labelled `und`, with score 0 and no spans. A
    model fitted on no data returns that result for every text.
    """
    aliased = AliasedInput(documents, "text")
    prediction = col("found")
    return aliased.restore(
        aliased.rows.withColumn("found", model.predict("text")),
        lang_pred=prediction["lang"],
        score=prediction["score"],
        lang_spans=prediction["spans"],
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Filter to rows predicted to be in one of `languages` with a score of at least `min_score`.

    `languages` defaults to all of the model's languages. Matching rows are returned unchanged.
    """
    aliased = AliasedInput(documents, "text")
    is_allowed = col("found.lang").isin(
        list(model.languages if languages is None else languages)
    )
    predictions = aliased.rows.withColumn("found", model.predict("text"))
    return aliased.restore(
        predictions.filter(is_allowed & (col("found.score") >= min_score))
    )


def _sample_training_texts(
    labelled_df: DataFrame, settings: CrfSettings
) -> list[tuple[str, str]]:
    """Collect a stratified sample of (label, passage), using each language's lowest text hashes."""
    candidates = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select("lang", "text", pmod(xxhash64("text"), lit(2**53)).alias("draw"))
    lang_counts = candidates.groupBy("lang").agg(approx_count_distinct("draw"))
    sizes = dict(lang_counts.take(settings.sample_documents // 2 + 1))
    if not sizes:
        return []
    if 2 * len(sizes) > settings.sample_documents:
        raise ValueError(
            "sample_documents must be at least twice the number of languages"
        )

    total = sum(sizes.values())
    quotas = {
        lang: math.floor(
            settings.sample_documents * (size / total + 1 / len(sizes)) / 2
        )
        for lang, size in sizes.items()
    }
    # Pre-filter by hash so that only the quota plus a safety margin has to be shuffled.
    thresholds = {
        lang: 2.0**53 * (2 * quotas[lang] + 30) / size for lang, size in sizes.items()
    }

    def lookup_by_language(values: Mapping[str, float]) -> Column:
        return map_from_arrays(lit(list(values)), lit(list(values.values())))[
            col("lang")
        ]

    max_offset = greatest(length("text") - settings.sample_chars, lit(0))
    start = (col("draw") % (max_offset + 1) + 1).cast("int")
    passage = make_valid_utf8(substring("text", start, settings.sample_chars))
    rank_window = Window.partitionBy("lang").orderBy("draw", "passage")
    sample = (
        candidates.filter(col("draw") < lookup_by_language(thresholds))
        .select("lang", "draw", passage.alias("passage"))
        .distinct()
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= lookup_by_language(quotas))
    )
    return sorted(map(tuple, sample.select("lang", "passage").collect()))


class _AlphabeticWords:
    """Texts tokenized into lowercase words, excluding words with no letters.

    Attributes:
        distinct: The vocabulary.
        tokens: Each word's index into `distinct`.
        text: Index of the text that each word belongs to.
        counts: Number of words in each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._all = Words(texts, _WORD_BYTES)
        vocabulary, tokens = self._all.vocabulary()
        self.distinct = [word.lower() for word in decode_texts(vocabulary)]
        has_letter = [
            word.isalpha() or any(map(str.isalpha, word)) for word in self.distinct
        ]
        self._kept = np.flatnonzero(np.array(has_letter, bool)[tokens])
        self.tokens, self.text = (
            tokens[self._kept],
            owners(self._all.counts)[self._kept],
        )
        self.counts = np.bincount(self.text, minlength=len(texts))

    def spans(self, labels: np.ndarray, label_names: pa.Array) -> pa.ListArray:
        """Return each text's spans of consecutive words with the same label."""
        span_keys = self.text * len(label_names) + labels
        first_idx = np.flatnonzero(np.diff(span_keys, prepend=-1))
        last_idx = np.flatnonzero(np.diff(span_keys, append=-1))
        start, end = self._all.char_spans(self._kept[first_idx], self._kept[last_idx])
        spans = pa.StructArray.from_arrays(
            [start, end, label_names.take(labels[first_idx])], ["start", "end", "lang"]
        )
        return to_list_array(spans, self.text[first_idx], len(self.counts))


def _extract_features(
    words: Sequence[str], lexicon: Mapping[str, Sequence[int]], settings: CrfSettings
) -> Features:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    offsets = segment_offsets(lengths)
    char_to_word = owners(lengths)
    characters = code_points("".join(words) + " " * _MAX_AFFIX_LENGTH)
    remaining_chars = lengths[char_to_word] - segment_positions(lengths)
    pairs = []

    def add_features(word_ids: np.ndarray, hashes: np.ndarray) -> None:
        pairs.append(
            (word_ids, (hashes >> (64 - settings.feature_bits)).view(np.int64))
        )

    ngrams = np.zeros(len(char_to_word), np.uint64)
    for size in range(1, _MAX_AFFIX_LENGTH + 1):
        ngrams = mix64(ngrams + characters[size - 1 : size - 1 + len(char_to_word)])
        eligible_ids = np.flatnonzero(lengths >= size)
        add_features(eligible_ids, mix64(ngrams[offsets[eligible_ids]] + 1))
        add_features(eligible_ids, mix64(ngrams[offsets[eligible_ids + 1] - size] + 2))
        if size <= _MAX_NGRAM_LENGTH:
            add_features(
                char_to_word[remaining_chars >= size], ngrams[remaining_chars >= size]
            )

    lexicon_matches = [
        (word_id, label)
        for word_id, word in enumerate(words)
        for label in lexicon.get(word, ())
    ]
    word_ids, labels = np.array(lexicon_matches, np.int64).reshape(-1, 2).T
    pairs.append((word_ids, 2**settings.feature_bits + labels))
    return Features(*map(np.concatenate, zip(*pairs)), len(words))


def _interleave_segments(counts: np.ndarray) -> np.ndarray:
    """Return a permutation of word indices that randomly interleaves short segments of the texts."""
    rng = np.random.default_rng(0)
    is_start = (segment_positions(counts) == 0) | (
        rng.random(counts.sum()) < 1 / _MEAN_SEGMENT_WORDS
    )
    return np.argsort(
        rng.permutation(is_start.sum())[np.cumsum(is_start) - 1], kind="stable"
    )
