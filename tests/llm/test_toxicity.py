import random
import re
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from shelftide.llm import queries
from shelftide.llm.frames import hash_sample
from shelftide.llm.toxicity import (
    TrainingConfig,
    _compute_gradient,
    score_toxicity,
    train_toxicity,
)
from tests.llm.brute_force import fold
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    table,
)

# Synthetic insults and their misspellings.
INSULTS = ["snorkwump", "plutzkorn", "wuzzlrot"]
MISSPELLED = ["snorkwumpp", "plutzk0rn", "WUZZLROTS"]


def generate_text_with_insults(seed, num_words, insults=()):
    rng = random.Random(seed)
    return " ".join(
        [
            generate_text(seed, num_words, vocabulary=300),
            *(rng.choices(insults, k=num_words // 25) if insults else []),
        ]
    )


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def get_toxicity_scores(spark, model, texts):
    docs = documents(
        spark, [(n, text, "x") for n, text in enumerate(texts)], toxicity=pa.string()
    )
    return [
        row.toxicity for row in score_toxicity(docs, model).orderBy("doc_id").collect()
    ]


@pytest.fixture(scope="module")
def training_set(spark):
    """Return documents and noisy labels: one in six documents is toxic, and some others are mislabeled as toxic."""
    rows = [
        (n, generate_text_with_insults(n, 50 + n % 90, INSULTS if n % 6 == 0 else ()))
        for n in range(600)
    ]
    labels = [(n, int(n % 6 == 0 or n % 23 == 0)) for n in range(610)]
    edge_case_rows = [*enumerate(EDGE_CASE_TEXTS, 600), (None, "no id"), *rows[:9]]
    return documents(spark, rows + edge_case_rows), make_labels_df(
        spark, [*labels, (1, 1), (2, None), (None, 1)]
    )


@pytest.fixture(scope="module")
def model(training_set):
    return train_toxicity(*training_set)


def test_flags_held_out_documents_without_false_positives(spark, corpus):
    labels = dict(read_sample_rows(corpus, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, corpus).collect()
    assert all(
        row.held_out == (fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert (0, 1) not in outcomes and outcomes.count((1, 1)) > outcomes.count((1, 0))


def test_generalizes_to_unseen_texts_and_misspellings(spark, model):
    insult_lists = [(), INSULTS, MISSPELLED]
    clean, toxic, misspelled = np.reshape(
        get_toxicity_scores(
            spark,
            model,
            [
                generate_text_with_insults(1000 + n, 100, insults)
                for insults in insult_lists
                for n in range(30)
            ],
        ),
        (3, 30),
    )
    assert clean.max() < 0.2 and toxic.min() > 0.9 and misspelled.min() > 0.5


def test_scores_full_text_regardless_of_length_and_word_order(spark, model):
    clean = generate_text_with_insults(1, 60_000)
    insults = " ".join(INSULTS * 800)
    clean_score, suffix_score, prefix_score = get_toxicity_scores(
        spark, model, [clean, f"{clean} {insults}", f"{insults} {clean}"]
    )
    assert clean_score < 0.5 < suffix_score == pytest.approx(prefix_score)


def test_edge_case_texts_score_as_non_toxic(spark, model):
    scores = get_toxicity_scores(spark, model, EDGE_CASE_TEXTS)
    assert (
        all(0 < score < 0.5 for score in scores) and scores[0] == scores[1] == scores[2]
    )


def test_training_is_partition_independent_and_respects_sample_limit(
    training_set, model
):
    docs, labels = training_set
    retrained_model = train_toxicity(docs.repartition(5), labels.coalesce(1))
    assert np.array_equal(retrained_model.buckets, model.buckets) and np.array_equal(
        retrained_model.vectors, model.vectors
    )
    sampled_model = train_toxicity(docs, labels, TrainingConfig(sample_documents=400))
    sampled_labels = labels.join(
        hash_sample(labels.dropna(), ["doc_id"], 400), "doc_id", "left_semi"
    )
    assert len(sampled_model.buckets) > 0 and not np.array_equal(
        sampled_model.bias, model.bias
    )
    assert np.array_equal(
        sampled_model.vectors, train_toxicity(docs, sampled_labels).vectors
    )


def test_distributed_gradients_produce_same_model(training_set):
    single_block_model, multi_block_model = (
        train_toxicity(*training_set, TrainingConfig(steps=12, block_entries=size))
        for size in (10**6, 300)
    )
    assert all(
        np.array_equal(values, vars(multi_block_model)[name])
        for name, values in vars(single_block_model).items()
    )


def test_training_is_robust_to_language_imbalance(spark):
    # Four synthetic languages, each with its own insults. 70% of the texts are in the first.
    alphabets = ["abcdefghij", "klmnopqrst", "uvwxyzäöüß", "αβγδεζηθικ"]
    rng = random.Random(0)
    insults = {
        letters: ["".join(rng.choices(letters, k=10)) for _ in range(20)]
        for letters in alphabets
    }

    def make_text(seed, letters, toxic):
        return " ".join(
            [
                generate_text(seed, 40, letters, 300),
                *random.Random(seed).sample(insults[letters], 16 * toxic),
            ]
        )

    rows = [
        (n, make_text(n, alphabets[max(n // 2 % 10 - 6, 0)], n % 2))
        for n in range(4000)
    ]
    model = train_toxicity(
        documents(spark, rows), make_labels_df(spark, [(n, n % 2) for n in range(4000)])
    )
    unseen_texts = [
        make_text(5000 + n, letters, toxic)
        for toxic in (0, 1)
        for letters in alphabets
        for n in range(10)
    ]
    clean, toxic = np.reshape(get_toxicity_scores(spark, model, unseen_texts), (2, -1))
    assert toxic.min() > 0.9 and clean.max() < 0.1


def test_empty_tables(spark, model):
    assert get_toxicity_scores(spark, model, []) == []
    untrained_model = train_toxicity(documents(spark, []), make_labels_df(spark, []))
    assert 0 < get_toxicity_scores(spark, untrained_model, ["anything"])[0] < 0.5


def test_score_matches_softmax_of_mean_subword_embedding(spark, model):
    def hash_to_bucket(ngram):
        return (
            reduce(
                lambda acc, char: (acc + ord(char)) * 0x9E3779B97F4A7C15 % 2**64,
                ngram,
                0,
            )
            >> 42
        )

    def compute_expected_score(text):
        words = [
            f" {word} "
            for word in re.findall("[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
        ]
        ngrams = [
            word[start : start + size]
            for word in words
            for size in range(3, 7)
            for start in range(len(word) - size + 1)
        ]
        mean_embedding = model.vectors[
            [0] * 500
            + [row_by_bucket.get(hash_to_bucket(ngram), 0) for ngram in ngrams]
        ].mean(axis=0)
        exp_logits = np.exp(mean_embedding @ model.weights + model.bias)
        return exp_logits[1] / exp_logits.sum()

    row_by_bucket = {int(bucket): row for row, bucket in enumerate(model.buckets, 1)}
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text_with_insults(1, 60),
        generate_text_with_insults(2, 60, INSULTS),
        generate_text_with_insults(3, 400, MISSPELLED),
    ]
    assert get_toxicity_scores(spark, model, texts) == pytest.approx(
        [compute_expected_score(text) for text in texts]
    )


def test_cross_entropy_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    labels = rng.random(7)
    features = rng.dirichlet(np.ones(5), 7)
    log_odds = rng.normal(size=6)

    def compute_loss(params):
        probs = 1 / (1 + np.exp(-features @ params[:-1] - params[-1]))
        return -(labels * np.log(probs) + (1 - labels) * np.log(1 - probs)).sum()

    numerical_gradient = [
        (compute_loss(log_odds + step) - compute_loss(log_odds - step)) / 2e-6
        for step in 1e-6 * np.eye(6)
    ]
    block = labels, np.full(7, 5), np.tile(np.arange(5), 7), features.ravel()
    assert _compute_gradient([block], log_odds) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_conflicting_labels_score_one_half(spark):
    tied_model = train_toxicity(
        documents(spark, [(1, "same words"), (2, "same words")]),
        make_labels_df(spark, [(1, 0), (2, 1)]),
    )
    assert get_toxicity_scores(spark, tied_model, ["same words"]) == pytest.approx(
        [0.5], abs=0.01
    )
