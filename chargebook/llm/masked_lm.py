"""Score documents by pseudo-likelihood under a masked language model trained on the corpus.

Each word is masked in turn and predicted from its left and right context, and the log probabilities
are summed (Salazar et al., "Masked Language Model Scoring", 2020). To keep the softmax small, the
network predicts a word's *class*: the word itself for the most frequent words, otherwise its
two-byte suffix. A word's probability within its class is proportional to its corpus count. Counts
for frequent words are broadcast; out-of-vocabulary (OOV) counts stay in Spark and are joined to the
documents that contain those words.

Training uses data-parallel gradient descent with parameter averaging. Documents are hash-partitioned
into a few stages. In each stage, every task trains a replica of the network on all the words in its
partition, and Spark averages the replicas. Training therefore makes a single pass over the corpus,
and only the model is collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from chargebook.llm.corpus import select_id_and_text, saved
from chargebook.llm.window_network import NetworkShape, WindowNetwork, initial_weights
from chargebook.llm.words import (
    Words,
    chunks,
    concat_ranges,
    run_offsets,
    split_words,
    hash_words,
)
from chargebook.operators.joins import null_safe_join

_N_SUFFIXES = 1 << 16
_EXAMPLES_PER_STEP = 2048
# Input id used to pad the context before and after a text.
_PADDING_ID = 0


@dataclass(frozen=True)
class MaskedModel:
    """A trained model. Its array sizes depend only on the vocabulary size and network shape.

    A *unit* is either a vocabulary word, stored as a hash in ``words``, or a possible suffix. Each
    unit has an input id, a class and a within-class log probability. For a suffix, that is the
    probability of a single occurrence. An OOV word multiplies it by its frequency in ``counts``,
    the materialised ``(word, n)`` table of every word in the corpus.
    """

    shape: NetworkShape
    counts: DataFrame
    words: np.ndarray
    inputs: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    weights: np.ndarray


def train_masked_model(
    docs: DataFrame,
    vocabulary_size: int = 200_000,
    n_stages: int = 3,
    shape: NetworkShape = NetworkShape(),
    seed: int = 0,
) -> MaskedModel:
    """Count all words in ``docs`` and train the network on them.

    With zero stages or no training words, the model ignores context. The weights vary slightly with
    input partitioning. Duplicate rows are counted each time. Every word retains its own count;
    ``vocabulary_size`` only limits how many are broadcast and therefore need no join.
    """
    texts = select_id_and_text(docs)
    model = _init_model(shape, saved(_count_corpus_words(texts)), vocabulary_size, seed)
    for stage in range(n_stages):
        shard = texts.where(pmod(xxhash64("doc_id", "text"), lit(n_stages)) == stage)
        model = replace(
            model, weights=_train_and_average_weights(shard.select("text"), model, seed)
        )
    return model


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, pseudo_log_likelihood, pseudo_perplexity)`` for every row.

    Tokens are words, with no normalisation. Lower perplexity means the text is more similar to the
    training corpus. Null or empty text has no tokens, a log-likelihood of 0 and a null perplexity.
    Long texts are not truncated. Ids pass through unchanged, so duplicate rows produce duplicate
    results. Other columns are ignored, and empty input returns no rows. Words not seen in the
    training corpus are scored with a count of one.
    """
    broadcast_model = _BroadcastModel(docs.sparkSession, model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder, network = broadcast_model.opened()
        for chunk in chunks(batches):
            examples = builder.examples(chunk["text"])
            log_probs = examples.log_shares.astype(np.float64)
            for start in range(0, len(log_probs), _EXAMPLES_PER_STEP):
                minibatch = slice(start, start + _EXAMPLES_PER_STEP)
                log_probs[minibatch] += network.log_probabilities(
                    *examples.masked(minibatch)
                )
            text_ids = np.repeat(np.arange(chunk.num_rows), examples.lengths)
            totals = np.bincount(text_ids, log_probs, chunk.num_rows).astype(np.float64)
            scores = {"doc_id": chunk["doc_id"], "n": examples.lengths, "total": totals}
            oov_counts = _count_words_per_text(
                text_ids[examples.is_unlisted], examples.unlisted, chunk.num_rows
            )
            yield pa.record_batch(scores | oov_counts)

    schema = "doc_id long, n long, total double, word array<long>, times array<int>"
    scored = select_id_and_text(docs).mapInArrow(score_partition, schema)
    # Ids may be null or duplicated, so add a surrogate key and materialise it to keep it stable.
    scored = saved(scored.withColumn("row", monotonically_increasing_id()))
    return (
        scored.join(_sum_oov_log_counts(scored, model.counts), "row", "left")
        .withColumn("total", col("total") + zeroifnull("log_counts"))
        .selectExpr(
            "doc_id",
            "n AS n_tokens",
            "total AS pseudo_log_likelihood",
            "exp(-try_divide(total, n)) AS pseudo_perplexity",
        )
    )


def _count_words_per_text(
    text_ids: np.ndarray, words: np.ndarray, n_texts: int
) -> dict[str, pa.Array]:
    """Return parallel lists of distinct words (``word``) and counts (``times``) for each text."""
    order = np.lexsort((words, text_ids))
    runs = run_offsets(text_ids[order], words[order])
    first_indices = order[runs[:-1]]
    offsets = np.searchsorted(text_ids[first_indices], np.arange(n_texts + 1)).astype(
        np.int32
    )
    columns = {"word": words[first_indices], "times": np.diff(runs).astype(np.int32)}
    return {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }


def _sum_oov_log_counts(scored: DataFrame, counts: DataFrame) -> DataFrame:
    """Sum the log corpus counts of each row's OOV words and return ``(row, log_counts)``."""
    oov_words = scored.select("row", inline(arrays_zip("word", "times")))
    # Single-precision terms sum exactly in a double, so the result is independent of row order.
    log_counts = expr("sum(times * double(float(ln(n)))) AS log_counts")
    return null_safe_join(oov_words, counts, ["word"]).groupBy("row").agg(log_counts)


def _encode_suffixes(words: Words) -> np.ndarray:
    """Encode the last two bytes of each word as an integer."""
    penultimate_bytes = np.where(
        words.ends - words.starts > 1, words.data[words.ends - 2], 0
    )
    return penultimate_bytes.astype(np.int32) << 8 | words.data[words.ends - 1]


def _count_corpus_words(texts: DataFrame) -> DataFrame:
    """Return ``(word, ending, n)`` for each distinct word in the corpus."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = split_words(chunk["text"])
            codes, uniques = pd.factorize(hash_words(words).view(np.int64))
            suffixes = np.zeros(len(uniques), np.int32)
            suffixes[codes] = _encode_suffixes(words)
            yield pa.record_batch(
                {"word": uniques, "ending": suffixes, "n": np.bincount(codes)}
            )

    counts = texts.select("text").mapInArrow(
        count_words, "word long, ending int, n long"
    )
    return counts.groupBy("word", "ending").agg(F.sum("n").alias("n"))


def _most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` words by descending frequency, keeping or dropping ties as a group.

    A plain top-k would send ``limit`` words from every task to a single task. Ranking the distinct
    counts is cheaper: a corpus of N words has fewer than sqrt(2N) of them.
    """
    cumulative_words = F.sum("count").over(Window.orderBy(desc("n")))
    histogram = counts.groupBy("n").count().withColumn("as_frequent", cumulative_words)
    min_count = histogram.where(col("as_frequent") <= limit).agg(F.min("n")).first()[0]
    top_words = counts.where(col("n") >= lit(min_count)).toArrow()
    return top_words.sort_by([("n", "descending"), ("word", "ascending")])


def _init_model(
    shape: NetworkShape, counts: DataFrame, vocabulary_size: int, seed: int
) -> MaskedModel:
    """Initialise a model from unigram counts, before any training on context."""
    vocabulary = _most_frequent_words(counts, vocabulary_size)
    word_counts = vocabulary["n"].to_numpy()
    word_suffixes = vocabulary["ending"].to_numpy()
    suffixes = counts.groupBy("ending").agg(F.sum("n").alias("n")).toArrow()
    suffix_counts = np.bincount(
        suffixes["ending"].to_numpy(), suffixes["n"].to_numpy(), _N_SUFFIXES
    )
    oov_counts = suffix_counts - np.bincount(word_suffixes, word_counts, _N_SUFFIXES)
    unit_counts = np.concatenate([word_counts, oov_counts])
    unit_suffixes = np.concatenate([word_suffixes, np.arange(_N_SUFFIXES)])

    def assign_ids(n_ids: int, n_word_ids: int) -> np.ndarray:
        """Assign dedicated ids to the top words and map the rest by suffix frequency rank."""
        n_word_ids = min(n_word_ids, len(word_counts))
        totals = np.bincount(unit_suffixes[n_word_ids:], unit_counts[n_word_ids:])
        ranks = np.argsort(np.argsort(-totals, kind="stable"))
        suffix_ids = np.minimum(
            n_word_ids + ranks[unit_suffixes[n_word_ids:]], n_ids - 1
        )
        return np.concatenate([np.arange(n_word_ids), suffix_ids]).astype(np.int32)

    classes = assign_ids(shape.n_outputs, shape.n_outputs // 4)
    class_counts = np.bincount(classes, unit_counts, shape.n_outputs)
    occurrences = np.concatenate([word_counts, np.ones(_N_SUFFIXES)])
    return MaskedModel(
        shape,
        counts=counts.select("word", "n"),
        words=vocabulary["word"].to_numpy(),
        inputs=_PADDING_ID
        + 1
        + assign_ids(shape.n_inputs - 1, shape.n_inputs * 3 // 4),
        classes=classes,
        log_shares=np.log(occurrences / (class_counts[classes] + 1)).astype(np.float32),
        weights=initial_weights(shape, class_counts, seed),
    )


def _train_and_average_weights(
    texts: DataFrame, model: MaskedModel, seed: int
) -> np.ndarray:
    """Train one replica per partition and average their parameters, weighted by word count."""
    broadcast_model = _BroadcastModel(texts.sparkSession, model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (builder, network), n_words = broadcast_model.opened(), 0
        for chunk in chunks(batches):
            examples = builder.examples(chunk["text"])
            order = np.random.default_rng(seed).permutation(len(examples.classes))
            for start in range(0, len(order), _EXAMPLES_PER_STEP):
                network.learn(
                    *examples.masked(order[start : start + _EXAMPLES_PER_STEP])
                )
            n_words += len(order)
        if n_words:
            indices = np.arange(len(network.weights))
            yield pa.record_batch(
                {
                    "place": indices,
                    "weight": network.weights,
                    "n": np.full(len(indices), n_words),
                }
            )

    replica_weights = texts.mapInArrow(
        train_partition, "place long, weight float, n long"
    )
    weighted_mean = expr("sum(double(weight) * n) / sum(n) AS mean")
    means = replica_weights.groupBy("place").agg(weighted_mean).toArrow()
    weights = model.weights.copy()
    weights[means["place"].to_numpy()] = means["mean"].to_numpy()
    return weights


class _Examples(NamedTuple):
    """A batch of encoded texts. Word ``i`` is ``inputs[places[i]]``; other inputs are padding."""

    lengths: np.ndarray
    inputs: np.ndarray
    places: np.ndarray
    sides: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    is_unlisted: np.ndarray
    unlisted: np.ndarray

    def masked(self, indices: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each selected word's context, excluding the word itself, and its target class."""
        return (
            self.inputs.take(self.places[indices][:, None] + self.sides),
            self.classes[indices],
        )


class _ExampleBuilder:
    """Encodes texts as examples using a model's lookup tables."""

    def __init__(self, model: MaskedModel):
        self._model = model
        self._known = pd.Index(model.words)

    def examples(self, texts: pa.Array) -> _Examples:
        model = self._model
        radius = self._model.shape.reach
        words = split_words(texts)
        hashes = hash_words(words).view(np.int64)
        vocab_indices = self._known.get_indexer(hashes)
        is_oov = vocab_indices < 0
        units = np.where(
            is_oov, len(self._known) + _encode_suffixes(words), vocab_indices
        )
        lengths = np.diff(words.firsts)
        starts = words.firsts + radius * np.arange(1, len(words.firsts) + 1)
        positions = concat_ranges(starts[:-1], lengths)
        inputs = np.full(starts[-1], _PADDING_ID, np.int32)
        inputs[positions] = model.inputs[units]
        context_offsets = np.delete(np.arange(-radius, radius + 1), radius)
        classes = model.classes[units]
        log_probs = model.log_shares[units]
        oov_hashes = hashes[is_oov]
        return _Examples(
            lengths,
            inputs,
            positions,
            context_offsets,
            classes,
            log_probs,
            is_oov,
            oov_hashes,
        )


class _BroadcastModel:
    """A model broadcast as plain arrays, so executors can unpickle it without this package."""

    def __init__(self, spark: SparkSession, model: MaskedModel):
        self._shape = model.shape
        self._arrays = spark.sparkContext.broadcast(
            vars(replace(model, shape=None, counts=None))
        )

    def opened(self) -> tuple[_ExampleBuilder, WindowNetwork]:
        model = MaskedModel(**self._arrays.value | {"shape": self._shape})
        return _ExampleBuilder(model), WindowNetwork(model.shape, model.weights)
