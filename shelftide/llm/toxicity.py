"""A fastText-style toxicity classifier on bags of subwords.

A text is represented by the mean embedding of its words' character n-grams, which feeds a linear
softmax layer. The embeddings and the softmax layer are trained jointly. A misspelling not seen in
training still shares most of its n-grams, and so their embeddings, with the intended word. Based
on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016).

Labels are noisy, and one embedding per n-gram would overfit that noise. Spark therefore first
counts how often each hashed n-gram occurs with each label. Informative n-grams get their own
embedding, and all others share one.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelftide.llm.batches import to_list_array, segment_sums, iter_text_chunks
from shelftide.llm.frames import hash_sample, share, sanitize_text, expand_struct
from shelftide.sources.scratch import materialize

_SHORTEST, _LONGEST = 3, 6
_BUCKET_BITS = 22
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Fibonacci hashing: an odd multiplier near 2**64 divided by the golden ratio mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Word-character lookup table, indexed by ASCII code. The last entry covers all non-ASCII characters.
_IS_WORD_CHAR = np.array([chr(code).isalnum() for code in range(128)] + [True])
_CHARACTERS_PER_CHUNK = 1 << 16
# Pseudo-count of the shared embedding in every bag, so that one n-gram cannot dominate a very short text.
_NEUTRAL_NGRAMS = 500
# Gradient terms are rounded to multiples of this step so that their sum does not depend on summation order.
_QUANTIZATION_STEP = 2.0**-36
_GRADIENTS_PER_SUM = 8

# A block of labelled bags: each text's label and entry count, then each entry's embedding row and weight.
_Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
_GradientFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    The model is trained on at most ``sample_documents`` labelled documents. An n-gram gets its own
    embedding if its likelihood-ratio statistic against the label is at least ``min_evidence``.
    ``block_entries`` is the approximate number of (document, n-gram) pairs a process handles at a
    time. It only shifts work between the driver and the executors, and never affects the model.
    """

    sample_documents: int = 40_000
    block_entries: int = 2_000_000
    min_evidence: float = 12.0
    dimensions: int = 16
    steps: int = 300
    learning_rate: float = 0.2
    weight_decay: float = 5e-4
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted parameters. Row 0 of ``vectors`` is the shared embedding, and row i + 1 embeds ``buckets[i]``."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train the classifier on the documents that have a row in ``labels`` (``doc_id``, ``toxic``).

    Null labels and null ids are ignored. Identical texts are deduplicated, and conflicting labels
    for the same text or id are averaged. With no labels, the model scores every text below 0.5.
    """
    mean_label = F.avg((F.col("toxic").cast("int") != 0).cast("double")).alias("toxic")
    valid_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(mean_label)
    )
    sampled_labels = F.broadcast(
        hash_sample(valid_labels, ["doc_id"], config.sample_documents)
    )
    labelled_docs = docs.select("doc_id", sanitize_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    sample = materialize(
        labelled_docs.groupBy("text").agg(F.avg("toxic").alias("toxic"))
    )
    if sample.count() > config.sample_documents:
        sample = materialize(hash_sample(sample, ["text"], config.sample_documents))

    buckets = _select_informative_buckets(sample, config)
    schema = "toxic double, rows array<int>, shares array<double>"
    bags = materialize(sample.mapInArrow(partial(_build_ngram_bags, buckets), schema))
    totals = bags.agg(
        F.count("*"),
        F.sum(F.col("toxic").cast("decimal(16, 14)")),
        F.sum(F.size("rows")),
    )
    num_docs, num_toxic, num_entries = (float(total or 0) for total in totals.first())
    with _make_gradient_fn(bags, num_entries, config.block_entries) as gradient_fn:
        return ToxicityModel(
            buckets,
            *_fit(
                gradient_fn, [num_docs - num_toxic, num_toxic], len(buckets) + 1, config
            ),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column with the predicted probability of label 1 for the full text.

    A null text or one without words gets the same score as a text with no informative n-grams.
    """
    broadcast_model = share(docs.sparkSession, model)

    @F.arrow_udf("double")
    def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = broadcast_model.value
        bucket_to_row = _build_bucket_lookup(local_model.buckets)
        # Logits are linear in the mean embedding, so they can be precomputed per row and then averaged.
        row_logits = local_model.vectors @ local_model.weights
        for batch in batches:
            bags = (
                _Bags.of(texts, bucket_to_row)
                for texts in iter_text_chunks(batch, _CHARACTERS_PER_CHUNK)
            )
            yield pa.array(
                _softmax(
                    np.vstack([bag.average(row_logits) for bag in bags])
                    + local_model.bias
                )[:, 1]
            )

    return expand_struct(
        docs, F.struct(predict_proba(sanitize_text()).alias("toxicity"))
    )


@dataclass(frozen=True)
class _Bags:
    """A sparse COO matrix holding the weight of each embedding row in each of ``size`` texts."""

    size: int
    texts: np.ndarray
    rows: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, bucket_to_row: np.ndarray) -> "_Bags":
        # Every text gets one entry for the shared row, which takes the remaining weight so that weights sum to 1.
        pairs = [np.arange(len(texts)) << 32]
        ngram_totals = np.zeros(len(texts))
        for text_indices, buckets in _hash_char_ngrams(texts):
            rows = bucket_to_row[buckets]
            informative = np.flatnonzero(rows)
            pairs.append(text_indices[informative] << 32 | rows[informative])
            ngram_totals += np.diff(
                np.searchsorted(text_indices, np.arange(len(texts) + 1))
            )
        pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
        text_indices = pairs >> 32
        rows = pairs.astype(np.int32)
        weights = np.where(
            rows > 0, counts / (ngram_totals + _NEUTRAL_NGRAMS)[text_indices], 0.0
        )
        weights[rows == 0] = 1 - np.bincount(text_indices, weights)
        return cls(len(texts), text_indices, rows, weights)

    def average(self, matrix: np.ndarray) -> np.ndarray:
        """Return, for each text, the weighted average of the ``matrix`` rows that its n-grams map to."""
        return np.column_stack(
            [
                np.bincount(self.texts, self.shares * v[self.rows], self.size)
                for v in matrix.T
            ]
        )


def _hash_char_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hash buckets of each word's character n-grams, including both word boundaries."""
    lowered = [f" {text.lower()} " for text in texts.to_pylist()]
    joined = "".join(lowered)
    end_offsets = np.cumsum([len(text) for text in lowered])
    for start in range(0, len(joined), 2 * _CHARACTERS_PER_CHUNK):
        count = min(2 * _CHARACTERS_PER_CHUNK, len(joined) - start)
        chunk = joined[start : start + count + _LONGEST].ljust(count + _LONGEST)
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        is_word_char = _IS_WORD_CHAR[np.minimum(code_points, 128)]
        code_points = np.where(is_word_char, code_points, ord(" ")).astype(np.uint64)
        text_indices = np.repeat(
            np.arange(len(end_offsets)),
            np.diff(np.clip(end_offsets - start, 0, count), prepend=0),
        )
        hashes = np.zeros(count, np.uint64)
        within_word = np.ones(count, bool)
        for length in range(1, _LONGEST + 1):
            hashes = (hashes + code_points[length - 1 :][:count]) * _HASH_MULTIPLIER
            if length > 2:
                within_word &= is_word_char[length - 2 :][:count]
            if length >= _SHORTEST:
                positions = np.flatnonzero(within_word)
                yield text_indices[positions], (
                    hashes[positions] >> np.uint64(64 - _BUCKET_BITS)
                ).view(np.int64)


def _select_informative_buckets(
    sample: DataFrame, config: TrainingConfig
) -> np.ndarray:
    """Return the sorted buckets whose G-test statistic is high enough to get their own embedding."""
    n_docs, n_toxic = sample.agg(
        F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0.0))
    ).first()
    partial_counts = sample.mapInArrow(
        _count_bucket_labels, "bucket long, documents double, toxic double"
    )
    counts = partial_counts.groupBy("bucket").agg(
        F.sum("documents").alias("having"), F.sum("toxic").alias("both")
    )
    n_bucket, n_both = F.col("having"), F.col("both")

    def sum_x_log_x(*cells):
        return sum(
            F.coalesce(F.lit(cell) * F.log(F.lit(cell)), F.lit(0.0)) for cell in cells
        )

    joint_terms = sum_x_log_x(
        n_both,
        n_bucket - n_both,
        n_toxic - n_both,
        n_docs - n_bucket - n_toxic + n_both,
        n_docs,
    )
    g_statistic = 2 * (
        joint_terms
        - sum_x_log_x(n_bucket, n_docs - n_bucket, n_toxic, n_docs - n_toxic)
    )
    return np.sort(
        counts.where(g_statistic >= config.min_evidence)
        .select("bucket")
        .toArrow()["bucket"]
        .to_numpy()
    )


def _count_bucket_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the texts in a partition that contain each bucket, and how many of those are toxic."""
    doc_counts = np.zeros(_NUM_BUCKETS)
    toxic_counts = np.zeros(_NUM_BUCKETS)
    for batch in batches:
        labels = batch["toxic"].to_numpy()
        for texts in iter_text_chunks(batch["text"], _CHARACTERS_PER_CHUNK):
            pairs = np.sort(
                np.concatenate(
                    [
                        indices << 32 | buckets
                        for indices, buckets in _hash_char_ngrams(texts)
                    ]
                )
            )
            text_indices, buckets = np.divmod(
                pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32
            )
            np.add.at(doc_counts, buckets, 1.0)
            np.add.at(toxic_counts, buckets, labels[text_indices])
            labels = labels[len(texts) :]
    seen = np.flatnonzero(doc_counts)
    yield pa.record_batch(
        {"bucket": seen, "documents": doc_counts[seen], "toxic": toxic_counts[seen]}
    )


def _build_ngram_bags(
    buckets: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bucket_to_row = _build_bucket_lookup(buckets)
    for batch in batches:
        remaining_labels = batch.select(["toxic"])
        for texts in iter_text_chunks(batch["text"], _CHARACTERS_PER_CHUNK):
            bags = _Bags.of(texts, bucket_to_row)
            sizes = np.bincount(bags.texts)
            chunk_labels = remaining_labels[: len(texts)]
            remaining_labels = remaining_labels[len(texts) :]
            with_rows = chunk_labels.append_column(
                "rows", to_list_array(bags.rows, sizes)
            )
            yield with_rows.append_column("shares", to_list_array(bags.shares, sizes))


def _pack_blocks(block_entries: int, bags: Iterable[Row]) -> Iterator[_Block]:
    def to_block(buffer: list[tuple]) -> _Block:
        labels, rows, weights = zip(*buffer, strict=True)
        return (
            np.array(labels),
            np.array([len(bag) for bag in rows]),
            np.concatenate(rows),
            np.concatenate(weights),
        )

    buffer, num_entries = [], 0
    for label, rows, weights in bags:
        buffer.append((label, np.array(rows, np.int32), np.array(weights)))
        num_entries += len(rows)
        if num_entries >= block_entries:
            yield to_block(buffer)
            buffer, num_entries = [], 0
    if buffer:
        yield to_block(buffer)


def _compute_gradient(blocks: Iterable[_Block], log_odds: np.ndarray) -> np.ndarray:
    """Compute the cross-entropy gradient with respect to each row's log odds. The last element is for the bias."""
    quantized_grad = np.zeros(len(log_odds))
    for labels, sizes, rows, weights in blocks:
        text_log_odds = segment_sums(weights * log_odds[rows], sizes) + log_odds[-1]
        errors = (
            _softmax(np.outer(text_log_odds, [0, 1]))[:, 1] - labels
        ) / _QUANTIZATION_STEP
        quantized_grad += np.bincount(
            rows, np.rint(weights * np.repeat(errors, sizes)), len(log_odds)
        )
        quantized_grad[-1] += np.rint(errors).sum()
    return quantized_grad * _QUANTIZATION_STEP


@contextmanager
def _make_gradient_fn(
    bags: DataFrame, entries: float, block_entries: int
) -> Iterator[_GradientFn]:
    """Yield a function that evaluates :func:`_compute_gradient` over all bags.

    Data that fits in one block is collected to the driver. Larger data is cached on the executors,
    and the partial gradients are summed with ``treeReduce``.
    """
    if entries <= block_entries:
        yield partial(
            _compute_gradient, list(_pack_blocks(block_entries, bags.toLocalIterator()))
        )
        return
    sc = bags.sparkSession.sparkContext
    num_partitions = min(ceil(entries / block_entries), sc.defaultParallelism)
    depth = max(ceil(log(num_partitions, _GRADIENTS_PER_SUM)), 1)
    blocks = bags.repartition(num_partitions).rdd.mapPartitions(
        partial(_pack_blocks, block_entries)
    )

    def aggregate_gradient(log_odds: np.ndarray) -> np.ndarray:
        bc_log_odds = sc.broadcast(log_odds)
        try:
            return blocks.mapPartitions(
                lambda part: [_compute_gradient(part, bc_log_odds.value)]
            ).treeReduce(np.add, depth)
        finally:
            bc_log_odds.destroy()

    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield aggregate_gradient
    finally:
        blocks.unpersist()


def _fit(
    gradient_fn: _GradientFn,
    label_totals: list[float],
    row_count: int,
    config: TrainingConfig,
) -> list[np.ndarray]:
    """Fit the embeddings, weights and bias to minimise cross-entropy, using full-batch Adam with linear rate decay."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((row_count, config.dimensions))
    weights = rng.normal(size=(config.dimensions, 2))
    bias = np.log(np.add(label_totals, [2, 1]))
    parameters = [embeddings, weights, bias]
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, config.steps + 1):
        # A softmax over two labels depends only on the difference of their logits.
        logit_grads = np.outer(
            gradient_fn(np.vstack([embeddings @ weights, bias]) @ [-1, 1]), [-1, 1]
        )
        row_grads = logit_grads[:-1]
        bias_grad = logit_grads[-1]
        gradients = [
            row_grads @ weights.T + config.weight_decay * embeddings,
            embeddings.T @ row_grads + config.weight_decay * weights,
            bias_grad,
        ]
        lr = config.learning_rate * (1 - step / (config.steps + 1))
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
    return parameters


def _build_bucket_lookup(buckets: np.ndarray) -> np.ndarray:
    bucket_to_row = np.zeros(_NUM_BUCKETS, np.int32)
    bucket_to_row[buckets] = np.arange(1, len(buckets) + 1)
    return bucket_to_row


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
