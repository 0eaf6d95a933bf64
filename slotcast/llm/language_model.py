"""Train a hashed maximum-entropy language model on a corpus, and score texts with it.

A text is tokenized into its words, with A-Z lowercased, followed by an end-of-sequence (EOS) token. A null text is
treated as empty, so it yields only the EOS token. Tokens are identified by a 64-bit hash.

The full token counts stay in a DataFrame. As context, every token keeps its own identity. As a prediction target, a
frequent token has its own entry in the network's vocabulary. The probability of any other token is the product of three
factors: that the token is *rare*, its hashed class among the rare tokens, and its share of that class by smoothed count.
This bounds the broadcast size regardless of the corpus, while probabilities over the full vocabulary still sum to one.
"""

import gc
from dataclasses import dataclass
from functools import cached_property, partial
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.batches import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    offsets_to_row_indices,
    rebatch_by_bytes,
)
from slotcast.llm.corpus import (
    select_id_and_text,
    get_most_frequent,
    deduplicate_by_id,
    materialize_and_free_shuffle,
)
from slotcast.llm.maxent import BRANCHING_FACTOR, Network, init_network
from slotcast.llm.weight_table import (
    GRADIENT_SCHEMA,
    OptimizerStep,
    WeightTable,
    to_gradient_stripes,
)
from slotcast.llm.words import GOLDEN_GAMMA, split_words
from slotcast.operators.joins import skew_join
from slotcast.session import get_shuffle_partitions
from slotcast.sources.workspace import create_scratch_dir, scratch_scope, materialize

# Additive smoothing, applied to every token and to a single unknown token that represents all unseen ones.
SMOOTHING = 0.5
_EOS_TOKEN = GOLDEN_GAMMA
# Minimum input per task, to amortize the cost of a gradient that may touch every weight.
_GRADIENT_TASK_BYTES = 2**23
# Sized so that the softmax computations for one chunk fit in the CPU cache.
_CHUNK_BYTES = 2**16
_COUNT_BUFFER_SIZE = 2**22
# Bounds the summed weights of a logit so that exp() stays within floating-point range.
_MAX_LOGIT = 30
# A frequent token's code is its vocabulary index. A rare token's code is the vocabulary size plus its masked hash.
_RARE_HASH_MASK = 2**30 - 1
_CODE_DTYPE = np.dtype("<i4")
# Mass assigned to an empty class.
_EPSILON = 1e-12


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Documents are partitioned into ``batches`` mini-batches by a hash of their tokens, and each epoch runs one
    update per mini-batch. Weights with fewer than ``damping`` observations receive only small updates.

    Each feature has a table of ``2 ** table_bits`` rows, regardless of corpus size. A task needs about 110
    bytes of memory per row, and emits up to 64 bytes per row in each update.
    """

    vocabulary_size: int = 2**17
    rare_classes: int = 2**9
    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    table_bits: int = 18
    epochs: int = 1
    batches: int = 6
    learning_rate: float = 1.6
    damping: float = 4.0

    @property
    def step(self) -> OptimizerStep:
        return OptimizerStep(
            self.learning_rate / len(self.features),
            self.damping,
            _MAX_LOGIT / len(self.features),
        )


@dataclass(frozen=True)
class Vocabulary:
    """The output vocabulary: ``frequent`` tokens with their ``counts``, a rare-token placeholder, and the rare classes."""

    frequent: np.ndarray
    counts: np.ndarray
    class_masses: np.ndarray

    def codes(self, tokens: np.ndarray) -> np.ndarray:
        indices = self._index.get_indexer(tokens)
        return np.where(
            indices >= 0, indices, len(self.frequent) + (tokens & _RARE_HASH_MASK)
        ).astype(_CODE_DTYPE)

    def targets(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the prediction targets and their token positions: one per token, then one class per rare token."""
        rare_id = len(self.frequent)
        rare_positions = np.flatnonzero(codes >= rare_id)
        classes = (
            rare_id + 1 + (codes[rare_positions] - rare_id) % len(self.class_masses)
        )
        return np.append(np.minimum(codes, rare_id), classes), np.append(
            np.arange(len(codes)), rare_positions
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.frequent)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    ``counts`` holds the ``count`` of every ``token``. ``total`` and ``distinct`` are the total and distinct token counts.
    """

    counts: DataFrame
    total: int
    distinct: int
    words: Vocabulary
    network: Network

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each document.

        ``score`` is the text's log10 probability, ``base_score`` is its log10 probability under the smoothed unigram
        baseline, and ``n_known`` is the number of its tokens seen in training. Rows with a null id are dropped, and
        duplicate ids keep the lexicographically greatest text. Other columns are ignored. Texts are never split:
        each is scored by a single task, which needs about 65 times the text's size in memory.
        """
        model_broadcast = _broadcast_model(docs.sparkSession, self.words, self.network)
        rare_token_type = "struct<token: long, n: long, lift: double>"
        schema = f"doc_id long, n_tokens long, log_counts double, score double, n_rare long, rare array<{rare_token_type}>"
        scored_df = materialize(
            select_id_and_text(deduplicate_by_id(docs)).mapInArrow(
                partial(_score_texts, model_broadcast), schema
            )
        )
        model_broadcast.destroy()

        # The join key can be skewed: a token that was rare in training may appear in most of the scored texts.
        rare_df = skew_join(
            scored_df.select("doc_id", F.inline("rare")),
            self.counts,
            "token",
            "left",
            spread_by="doc_id",
        )
        rare_df = rare_df.groupBy("doc_id").agg(
            F.expr("sum(nvl2(count, n, 0)) AS known"),
            F.expr(f"sum(n * log10(coalesce(count, 0) + {SMOOTHING}D)) AS log_rare"),
            F.expr("sum(nvl2(count, lift, 0)) AS lift"),
        )
        total_mass = _smoothed_mass(self.total, self.distinct)
        rare_mass = total_mass - float((self.words.counts + SMOOTHING).sum())
        return (
            scored_df.join(rare_df, "doc_id", "left")
            .fillna(0, ["known", "log_rare", "lift"])
            .select(
                "doc_id",
                "n_tokens",
                F.expr("n_tokens - n_rare + known AS n_known"),
                (
                    F.expr("log_counts + log_rare")
                    - F.col("n_tokens") * log10(total_mass)
                ).alias("base_score"),
                (
                    F.expr("score + log_rare + lift")
                    - F.col("n_rare") * log10(rare_mass)
                ).alias("score"),
            )
        )


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the ``text`` of every row, including duplicates.

    The input is scanned twice: once to count tokens, and once to encode them and write the mini-batches.
    A model trained on empty input assigns probability one to every text.
    """
    texts = select_id_and_text(docs).select("text")
    counts_df = (
        texts.mapInArrow(_count_tokens, "token long, count long")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )
    counts_df = materialize_and_free_shuffle(counts_df)
    by_class = counts_df.groupBy(
        F.expr(f"(token & {_RARE_HASH_MASK}) % {config.rare_classes}")
    )
    class_counts = np.zeros((config.rare_classes, 2), np.int64)
    for class_id, *stats in by_class.agg(F.sum("count"), F.count("*")).collect():
        class_counts[class_id] = stats
    total, distinct = class_counts.sum(axis=0).tolist()

    frequent = (
        get_most_frequent(counts_df, config.vocabulary_size).toArrow().sort_by("token")
    )
    tokens = frequent["token"].to_numpy()
    token_counts = frequent["count"].to_numpy()
    masses = token_counts + SMOOTHING
    frequent_mass_by_class = np.bincount(
        (tokens & _RARE_HASH_MASK) % config.rare_classes, masses, config.rare_classes
    )
    vocab = Vocabulary(
        tokens,
        token_counts,
        np.maximum(class_counts @ [1, SMOOTHING] - frequent_mass_by_class, _EPSILON),
    )
    tree_masses = (
        np.append(masses, _smoothed_mass(total, distinct) - masses.sum()),
        vocab.class_masses,
    )
    network = init_network(tree_masses, config.features, config.table_bits)
    if total:
        network = _run_gradient_descent(texts, total, vocab, network, config)
    return LanguageModel(counts_df, total, distinct, vocab, network)


def gradient_task_count(spark: SparkSession, batch_bytes: int) -> int:
    """Return the number of tasks per mini-batch.

    Each task may emit a full gradient, so the count is capped by cluster parallelism rather than growing with the corpus.
    """
    max_tasks = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return min(1 + batch_bytes // _GRADIENT_TASK_BYTES, max_tasks)


def _smoothed_mass(total: int, distinct: int) -> float:
    return total + SMOOTHING * (distinct + 1)


def _broadcast_model(
    spark: SparkSession, vocab: Vocabulary, network: Network | tuple = ()
) -> Broadcast:
    return spark.sparkContext.broadcast(
        ((vocab.frequent, vocab.counts, vocab.class_masses), tuple(network))
    )


def _load_broadcast_model(shared: Broadcast) -> tuple[Vocabulary, Network]:
    vocab_fields, (*network_fields, weights) = shared.value
    return Vocabulary(*vocab_fields), Network(
        *network_fields, weights.astype(np.float32)
    )


def _run_gradient_descent(
    texts: DataFrame,
    num_tokens: int,
    vocab: Vocabulary,
    network: Network,
    config: TrainingConfig,
) -> Network:
    """Run mini-batch gradient descent. Each step reads only its own batch and collects only the updated weights."""
    spark = texts.sparkSession
    num_tasks = gradient_task_count(
        spark, num_tokens * _CODE_DTYPE.itemsize // config.batches
    )
    with scratch_scope():
        codes_dir = create_scratch_dir(spark) / "codes"
        weight_table = WeightTable(network.weights.shape, config.step)
        encoded_df = texts.mapInArrow(
            partial(_encode_tokens, _broadcast_model(spark, vocab)), "codes binary"
        )
        batched_df = encoded_df.selectExpr(
            "codes", f"int(pmod(xxhash64(codes), {config.batches})) AS batch"
        )
        batched_df.write.partitionBy("batch").parquet(codes_dir.path)
        train_df = spark.read.schema(batched_df.schema).parquet(codes_dir.path)
        for batch_id in list(range(config.batches)) * config.epochs:
            model_broadcast, batch_df = _broadcast_model(
                spark, vocab, network
            ), train_df.where(train_df.batch == batch_id).coalesce(num_tasks)
            weights = weight_table.update(
                batch_df.mapInArrow(
                    partial(_compute_gradients, model_broadcast), GRADIENT_SCHEMA
                ),
                num_tasks,
            )
            network = network._replace(weights=weights)
            model_broadcast.destroy()
            # Spark keeps the gradient shuffle files on disk until garbage collection runs in Python and then in the JVM.
            gc.collect()
            spark._jvm.System.gc()
    return network


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes and the per-text offsets."""
    words = split_words(texts)
    return np.insert(words.hashes, words.bounds[1:], _EOS_TOKEN).view(
        np.int64
    ), words.bounds + np.arange(len(words.bounds))


def _count_tokens(batches: Batches) -> Batches:
    def count_buffered(buffer: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            pc.value_counts(pa.chunked_array(buffer, pa.int64())).flatten(),
            ["token", "count"],
        )

    buffer: list[np.ndarray] = []
    for batch in rebatch_by_bytes(batches, "text"):
        buffer.append(tokenize(batch["text"])[0])
        if sum(map(len, buffer)) >= _COUNT_BUFFER_SIZE:
            yield count_buffered(buffer)
            buffer = []
    yield count_buffered(buffer)


def _encode_tokens(shared: Broadcast, batches: Batches) -> Batches:
    vocab = Vocabulary(*shared.value[0])
    for batch in rebatch_by_bytes(batches, "text"):
        tokens, offsets = tokenize(batch["text"])
        buffers = [
            None,
            pa.py_buffer(offsets * _CODE_DTYPE.itemsize),
            pa.py_buffer(vocab.codes(tokens)),
        ]
        packed = pa.Array.from_buffers(pa.large_binary(), len(batch), buffers)
        yield pa.record_batch({"codes": packed.cast(pa.binary())})


def _compute_gradients(shared: Broadcast, batches: Batches) -> Batches:
    vocab, network = _load_broadcast_model(shared)
    accumulators = np.zeros((2, *network.weights.shape), np.float32)
    for batch in rebatch_by_bytes(batches, "codes", size=_CHUNK_BYTES):
        data, byte_offsets = get_bytes_and_offsets(batch["codes"])
        codes = data.view(_CODE_DTYPE)
        targets, positions = vocab.targets(codes)
        network.add_gradient(
            targets,
            network.contexts(codes, byte_offsets // _CODE_DTYPE.itemsize).take(
                positions, 1
            ),
            *accumulators,
        )
    yield from to_gradient_stripes(accumulators.reshape(2, -1, BRANCHING_FACTOR))


def _score_texts(shared: Broadcast, batches: Batches) -> Batches:
    """Compute each text's partial scores from the network alone.

    A rare token's ``lift`` is the log10 ratio of its class's probability in context to the class's prior.
    """
    vocab, network = _load_broadcast_model(shared)
    log_counts = np.append(np.log10(vocab.counts + SMOOTHING), 0)
    class_log_priors = np.log10(vocab.class_masses / vocab.class_masses.sum())
    for batch in rebatch_by_bytes(batches, "text", size=_CHUNK_BYTES):
        tokens, offsets = tokenize(batch["text"])
        codes = vocab.codes(tokens)
        targets, positions = vocab.targets(codes)
        log_probs = network.log10_probabilities(
            targets, network.contexts(codes, offsets).take(positions, 1)
        )
        rare_positions = positions[len(tokens) :]
        classes = targets[len(tokens) :] - len(log_counts)
        rare_offsets = np.searchsorted(rare_positions, offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "log_counts": np.add.reduceat(
                    log_counts[targets[: len(tokens)]], offsets[:-1]
                ),
                "score": np.add.reduceat(log_probs[: len(tokens)], offsets[:-1]),
                "n_rare": np.diff(rare_offsets),
                "rare": _aggregate_by_token(
                    tokens[rare_positions],
                    log_probs[len(tokens) :] - class_log_priors[classes],
                    rare_offsets,
                ),
            }
        )


def _aggregate_by_token(
    tokens: np.ndarray, lifts: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Return the distinct tokens of each text, with their counts and summed lifts."""
    row_indices = offsets_to_row_indices(offsets)
    order = np.lexsort((tokens, row_indices))
    is_group_start = np.diff(row_indices, prepend=-1) > 0
    is_group_start[1:] |= tokens[order[1:]] != tokens[order[:-1]]
    group_starts = np.flatnonzero(is_group_start)
    fields = (
        tokens[order[group_starts]],
        np.diff(group_starts, append=len(tokens)),
        np.add.reduceat(lifts[order], group_starts),
    )
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["token", "n", "lift"]),
        lengths_to_offsets(is_group_start)[offsets],
    )
