"""Language identification by logistic regression on the TF-IDF of hashed character n-grams."""

from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.corpus import TEXT, restore_columns, prefix_columns
from rollbook.llm.ftrl import Example, FtrlOptimiser, fit_temperature, softmax
from rollbook.llm.workers import (
    Batches,
    map_batches,
    prepare_workers,
    rebatch_by_text_size,
    tree_aggregate,
)
from rollbook.operators.frames import extend, create_local_df, aggregate_by
from rollbook.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WINDOW_CHARS = 1 << 18
_CALIBRATION_INTERVAL = 5


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted model whose size is bounded by the number of hashed features and ``MAX_LANGUAGES``."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability, breaking ties alphabetically."""
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0
        features, values = tf_idf(text, self.idf)
        logits = (values @ self.weights.take(features, axis=0)).astype(np.float64)
        probabilities = softmax(logits / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _hash_ngrams(window: str) -> np.ndarray:
    """Return the feature index of each n-gram starting in the first ``_WINDOW_CHARS`` characters."""
    code_points = np.frombuffer(window.encode("utf-32-le"), "<u4")
    hashes = np.ones(len(code_points), np.uint32)
    ngram_hashes = []
    for offset in range(_MAX_NGRAM_LENGTH):
        next_chars = code_points[offset : offset + _WINDOW_CHARS]
        hashes = (hashes[: len(next_chars)] + next_chars) * _HASH_MULTIPLIER
        ngram_hashes.append(hashes)
    return np.concatenate(ngram_hashes) >> (32 - _FEATURE_BITS)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature indices of the full lower-cased text and their counts."""
    text = f" {text.lower()} "
    if len(text) <= _WINDOW_CHARS:
        return np.unique(_hash_ngrams(text), return_counts=True)
    window_length = _WINDOW_CHARS + _MAX_NGRAM_LENGTH
    windows = (
        text[start : start + window_length]
        for start in range(0, len(text), _WINDOW_CHARS)
    )
    counts = sum(
        np.bincount(_hash_ngrams(window), minlength=_NUM_FEATURES) for window in windows
    )
    return np.flatnonzero(counts).astype(np.uint32), counts[counts > 0]


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices and L2-normalised TF-IDF values, using sublinear term frequency."""
    features, counts = count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, values / np.sqrt(values @ values)


def fit_language_classifier(
    docs: DataFrame,
    max_examples: int = 6000,
    optimiser: FtrlOptimiser = FtrlOptimiser(),
    epochs: int = 3,
) -> LanguageClassifier:
    """Fit a classifier on ``text`` and ``lang``, ignoring rows with no language or no letters.

    Document frequencies are computed over all remaining rows. The weights and temperature are
    fitted on at most ``max_examples`` distinct texts, sampled by hash with an equal quota per
    language. Every fifth text is held out for temperature calibration, and the rest are used to
    train for ``epochs`` epochs.
    """
    labelled = docs.selectExpr(f"{TEXT} AS text", "CAST(lang AS STRING) AS lang")
    labelled = labelled.filter("lang IS NOT NULL").filter(F.col("text").rlike(r"\p{L}"))
    labelled = extend(
        labelled, draw="shiftrightunsigned(xxhash64(text), 11) / pow(2, 53)"
    )
    lang_counts = aggregate_by(
        labelled, ["lang"], rows="count(*)", texts="approx_count_distinct(draw)"
    )
    lang_counts = sorted(lang_counts.limit(MAX_LANGUAGES + 1).collect())
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang may have at most {MAX_LANGUAGES} values")
    if not (languages := tuple(row.lang for row in lang_counts)):
        return LanguageClassifier((), np.empty(0), np.empty(0), 1.0)
    frequencies = tree_aggregate(
        labelled.select("text"), _count_document_frequencies, np.add
    )
    idf = 1 + np.log(
        (1 + sum(row.rows for row in lang_counts)) / (1 + frequencies), dtype=np.float32
    )

    def train(batches: Batches):
        """Stream the sample through the optimiser, then calibrate. Held-out texts must come last."""
        weights = np.zeros((_NUM_FEATURES, len(languages)), np.float32)
        logits = []
        labels = []
        records = (
            record
            for batch in rebatch_by_text_size(batches)
            for record in batch.to_pylist()
        )
        for is_holdout, split in groupby(records, itemgetter("is_set_aside")):
            examples = (
                Example(*tf_idf(record["text"], idf), record["label"])
                for record in split
            )
            if not is_holdout:
                weights = optimiser.fit(examples, *weights.shape)
                continue
            for features, values, label in examples:
                logits.append(values @ weights[features])
                labels.append(label)
        temperature = (
            fit_temperature(np.array(logits, float), np.array(labels))
            if labels
            else 1.0
        )
        yield [weights.tobytes()], [temperature]

    sample = _sample_per_language(labelled, lang_counts, max_examples).repartition(1)
    sample = extend(
        sample, epoch=f"explode(sequence(1, if(is_set_aside, 1, {epochs}), 1))"
    )
    sample = sample.sortWithinPartitions("is_set_aside", "epoch", "place", "label")
    weights, temperature = map_batches(
        sample, train, "weights BINARY, temperature DOUBLE"
    ).first()
    weights = np.frombuffer(weights, np.float32).reshape(_NUM_FEATURES, len(languages))
    return LanguageClassifier(languages, idf, weights, temperature)


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Add ``lang_pred``, predicted from the text alone, and its calibrated probability ``score``.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the classifier had
    no training data.
    """
    prefixed = prefix_columns(docs, f"{TEXT} AS text")
    predictions = prefixed.withColumn(
        "guess", _predict_language(docs.sparkSession, classifier)
    )
    return restore_columns(predictions.select("*", "guess.*"), "lang_pred", "score")


def filter_by_language_score(
    docs: DataFrame, classifier: LanguageClassifier, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a score of at least ``min_score``."""
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return restore_columns(
        identify_languages(prefix_columns(docs, "text"), classifier).filter(
            is_confident
        )
    )


def _predict_language(spark: SparkSession, classifier: LanguageClassifier) -> Column:
    prepare_workers(spark)
    classifier_bc = spark.sparkContext.broadcast(classifier)
    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    @F.arrow_udf("STRUCT<lang_pred: STRING, score: DOUBLE>")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.array(
            [classifier_bc.value.predict(text.as_py()) for text in texts], result_type
        )

    return predict_language("text")


def _count_document_frequencies(batches: Batches) -> np.ndarray:
    frequencies = np.zeros(_NUM_FEATURES, np.int64)
    for batch in batches:
        for text in batch["text"]:
            frequencies[count_ngrams(text.as_py())[0]] += 1
    return frequencies


def _sample_per_language(
    labelled: DataFrame, lang_counts: list[Row], max_examples: int
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes per language, with their rank as ``place``.

    A filter on the hash first keeps about twice the quota, so only those hashes need to be ranked.
    """
    quota = max(max_examples // len(lang_counts), 1)
    fractions = [
        (row.lang, label, (2 * quota + 20) / row.texts)
        for label, row in enumerate(lang_counts)
    ]
    fractions = create_local_df(
        labelled.sparkSession, fractions, "lang STRING, label INT, chance DOUBLE"
    )
    candidates = labelled.join(F.broadcast(fractions), "lang").filter("draw < chance")
    candidates = materialize(candidates.dropDuplicates(["label", "draw"]))
    lowest_hashes = aggregate_by(
        candidates,
        ["label"],
        draws=f"slice(sort_array(collect_list(draw)), 1, {quota})",
    )
    ranks = lowest_hashes.selectExpr("label", "posexplode(draws) AS (place, draw)")
    sample = candidates.join(F.broadcast(ranks), ["label", "draw"])
    holdout_expr = f"(place + 1) % {_CALIBRATION_INTERVAL} = 0 AS is_set_aside"
    return sample.selectExpr("place", holdout_expr, "label", "text")
