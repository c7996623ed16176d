"""Score documents by masked pseudo-likelihood (Salazar et al. 2020).

Each word is masked in turn and predicted from its left and right context:

    P(word | context) = P(class of word | context) * count of word / count of its class

The network predicts the first factor. The most frequent words each have their own class, and rarer
words are bucketed into classes by frequency. Counts cover every word in the corpus: those of
frequent words are broadcast, and the long tail is looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollbook.llm.arrays import Ragged, sizes_to_offsets
from rollbook.llm.corpus import select_texts
from rollbook.llm.hashing import NOT_FOUND, HashTable
from rollbook.llm.window_network import Architecture, WindowNetwork
from rollbook.llm.words import hash_words
from rollbook.llm.workers import (
    Batches,
    map_batches,
    rebatch_by_text_size,
    tree_aggregate,
)
from rollbook.operators.frames import extend, aggregate_by
from rollbook.operators.histograms import build_histogram
from rollbook.operators.skew import lookup_join
from rollbook.scratch import materialize

_COUNT_BATCH_BYTES = 32 << 20
_SCORE_BATCH_WORDS = 4096


@dataclass(frozen=True)
class Vocabulary:
    """Ranks of the frequent words, with the input id, class and log P(word | class) of each rank.

    The last entry of each per-rank array, indexed by ``NOT_FOUND``, represents a rare word with a
    count of 1.
    """

    ranks: HashTable
    inputs: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    class_counts: np.ndarray

    @classmethod
    def of(
        cls, frequent_words: pa.Table, total_count: int, architecture: Architecture
    ) -> "Vocabulary":
        frequent_words = frequent_words.sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        counts = frequent_words["count"].to_numpy()
        last_class = architecture.branches**2 - 1
        classes = np.full(len(counts) + 1, last_class, np.int16)
        cum_counts = sizes_to_offsets(counts)
        start = 0
        for class_id in range(last_class):
            target_count = (cum_counts[-1] - cum_counts[start]) / (
                last_class - class_id
            )
            stop = np.searchsorted(cum_counts, cum_counts[start] + target_count)
            classes[start:stop], start = class_id, stop
        # Reserve one count for words that are not in the corpus.
        class_counts = np.bincount(
            classes, np.append(counts, total_count - cum_counts[-1] + 1)
        )
        log_shares = np.log(np.append(counts, 1) / class_counts[classes])
        # Input 0 pads text boundaries. Words beyond the embedding table share their group's embedding.
        word_inputs = 1 + architecture.branches + np.arange(len(classes))
        inputs = np.where(
            word_inputs < architecture.inputs,
            word_inputs,
            1 + classes // architecture.branches,
        )
        ranks = HashTable.of(frequent_words["word"].to_numpy().view(np.uint64))
        return cls(ranks, inputs.astype(np.int32), classes, log_shares, class_counts)

    def windows(
        self, ranks: Ragged, radius: int, order: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (positions, contexts, classes) for the words in ``order``."""
        centres = np.arange(len(ranks.values)) + radius * (ranks.owners() + 1)
        padded = np.zeros(len(centres) + radius * (len(ranks) + 1), np.int64)
        padded[centres] = self.inputs[ranks.values]
        context_offsets = np.r_[-radius:0, 1 : radius + 1][:, None]
        classes = self.classes[ranks.values]
        for start in range(0, len(order), batch_size):
            positions = order[start : start + batch_size]
            positions = positions[np.argsort(classes[positions], kind="stable")]
            yield positions, padded.take(
                centres[positions] + context_offsets
            ).T.copy(), classes[positions]


@dataclass(frozen=True)
class MaskedModel:
    network: WindowNetwork
    vocabulary: Vocabulary
    rare_words: DataFrame


def _hash_lowercase_words(batch: pa.RecordBatch) -> Ragged:
    return hash_words(pc.utf8_lower(batch["text"]))


def _lookup_ranks(words: Ragged, vocabulary: Vocabulary) -> Ragged:
    return Ragged(vocabulary.ranks.get(words.values), words.bounds)


def count_words(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each lower-cased ``word``, identified by its hash."""

    def count_partition(batches: Batches):
        for batch in rebatch_by_text_size(batches, _COUNT_BATCH_BYTES):
            words = np.concatenate(
                [
                    _hash_lowercase_words(chunk).values
                    for chunk in rebatch_by_text_size([batch])
                ]
            )
            yield np.unique(words.view(np.int64), return_counts=True)

    partial_counts = map_batches(
        select_texts(docs).select("text"), count_partition, "word BIGINT, count BIGINT"
    )
    return aggregate_by(partial_counts, ["word"], count="sum(count)")


def fit_masked_model(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    rounds: int = 4,
    epochs: int = 1,
    batch_words: int = 4096,
    learning_rate: float = 0.02,
    max_frequent_words: int = 1 << 20,
    seed: int = 0,
) -> MaskedModel:
    """Count all words and train the network on the full corpus for ``epochs`` epochs.

    Documents are split by hash into ``rounds``. In each round, every partition trains a local copy
    of the network, and the copies are averaged (federated averaging, McMahan et al. 2017). The
    result therefore depends slightly on the input partitioning. Counts are broadcast for at most
    ``max_frequent_words`` words; words with equal counts are either all frequent or all rare.
    """
    counts = materialize(count_words(docs))
    count_stats = build_histogram(counts, [], "count").selectExpr(
        "coalesce(sum(count * frequency), 0)",
        f"coalesce(max(if(above + frequency > {max_frequent_words}, count, NULL)), 0)",
    )
    total_count, max_rare_count = count_stats.first()
    is_frequent = f"count > {max_rare_count}"
    vocabulary = Vocabulary.of(
        counts.filter(is_frequent).toArrow(), total_count, architecture
    )
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def train_round(network: WindowNetwork, round_index: int) -> WindowNetwork:
        def iter_shuffled_batches(batches: Batches):
            rng = np.random.default_rng([seed, round_index])
            for batch in rebatch_by_text_size(batches):
                ranks = _lookup_ranks(_hash_lowercase_words(batch), vocabulary_bc.value)
                order = rng.permutation(len(ranks.values))
                windows = vocabulary_bc.value.windows(
                    ranks, architecture.reach, order, batch_words
                )
                yield from ((contexts, classes) for _, contexts, classes in windows)

        def train_partition(batches: Batches) -> np.ndarray:
            local_network, n_words = network.trained(
                iter_shuffled_batches(batches),
                learning_rate * (1 - round_index / epochs / rounds),
            )
            return np.append(local_network.parameters, np.float32(1)) * n_words

        round_docs = docs.filter(
            f"pmod(xxhash64(doc_id, text), {rounds}) = {round_index % rounds}"
        )
        sums = tree_aggregate(
            select_texts(round_docs).select("text"), train_partition, np.add
        )
        return (
            WindowNetwork(architecture, sums[:-1] / sums[-1]) if sums[-1] else network
        )

    network = WindowNetwork.untrained(architecture, vocabulary.class_counts, seed)
    for round_index in range(epochs * rounds):
        network = train_round(network, round_index)
    return MaskedModel(network, vocabulary, counts.filter(f"NOT {is_frequent}"))


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_words``, total ``log_likelihood`` and ``pseudo_perplexity`` per row.

    A word missing from the training corpus is scored as if it occurred once. A text without words,
    such as a null or empty one, has a log-likelihood of 0 and a null perplexity.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.network, model.vocabulary)
    )

    def score_partition(batches: Batches):
        network, vocabulary = model_bc.value
        for batch in rebatch_by_text_size(batches):
            words = _hash_lowercase_words(batch)
            ranks = _lookup_ranks(words, vocabulary)
            radius = network.architecture.reach
            log_probs = vocabulary.log_shares[ranks.values]
            order = np.arange(len(ranks.values))
            for positions, *examples in vocabulary.windows(
                ranks, radius, order, _SCORE_BATCH_WORDS
            ):
                log_probs[positions] += network.log_probabilities(*examples)
            rare_positions = np.flatnonzero(ranks.values == NOT_FOUND)
            offsets = np.searchsorted(rare_positions, words.bounds).astype(np.int32)
            rare_words = pa.ListArray.from_arrays(
                offsets, words.values[rare_positions].view(np.int64)
            )
            yield batch["doc_id"], words.sizes, words.sums(log_probs), rare_words

    schema = "doc_id BIGINT, n_words BIGINT, with_counts_of_1 DOUBLE, rare_words ARRAY<BIGINT>"
    scored = map_batches(select_texts(docs), score_partition, schema)
    scored = materialize(extend(scored, row="monotonically_increasing_id()"))
    occurrences = scored.selectExpr("row", "explode(rare_words) AS word")
    rare_counts = lookup_join(
        occurrences, model.rare_words.filter("count > 1"), ["word"], "inner"
    )
    # Sum as decimals so that the result does not depend on row order.
    corrections = aggregate_by(
        rare_counts, ["row"], gain="double(sum(CAST(ln(count) AS DECIMAL(8, 6))))"
    )
    totals = scored.join(corrections, "row", "left").selectExpr(
        "doc_id", "n_words", "with_counts_of_1 + coalesce(gain, 0) AS log_likelihood"
    )
    return extend(totals, pseudo_perplexity="exp(-try_divide(log_likelihood, n_words))")
