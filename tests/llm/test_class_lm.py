import random
from collections import Counter
from itertools import pairwise
from math import isfinite, log10

import numpy as np
import pyarrow as pa
import pytest

from shelftide.llm import queries
from shelftide.llm.class_lm import ClassModelConfig, score_texts, train_class_model
from shelftide.llm.word_classes import (
    count_class_bigrams,
    exchange_clustering,
    reassign_classes,
)
from tests.llm.brute_force import fold, split_on_whitespace, unigram_scores
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_tuples,
    generate_text,
    read_sample_rows,
)

PARTS_OF_SPEECH = [
    ["the", "a", "some"],
    ["cat", "dog", "bird", "fish"],
    ["sees", "likes", "hears"],
]


def generate_sentences(seed, n_sentences):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(words) for _ in range(n_sentences) for words in PARTS_OF_SPEECH
    )


def get_word_classes(model, words):
    class_overrides = {
        row.word: row.moved_to for row in model.word_counts.dropna().collect()
    }
    unit_classes = model.classes[model.units.of(pa.array(words, pa.string()))].tolist()
    return [
        class_overrides.get(word, unit_class)
        for word, unit_class in zip(words, unit_classes)
    ]


def test_baseline_matches_unigram_reference_and_class_model_beats_it_on_held_out_docs(
    spark, corpus
):
    docs = read_sample_rows(corpus, "documents", "doc_id", "text")
    train_texts = [text for doc_id, text in docs if fold(doc_id, 7) != 2]
    rows = queries.language_model_scores(spark, corpus).orderBy("doc_id").collect()
    expected = unigram_scores(train_texts, [text for _, text in docs])
    assert np.allclose(
        [(row.n_tokens, row.n_known, row.base_score) for row in rows],
        expected,
        rtol=1e-12,
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.95


@pytest.mark.parametrize("broadcast_words", [0, 30, 10_000])
def test_edge_case_scores_match_per_token_reference(spark, broadcast_words):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        generate_sentences(1, 50),
        generate_text(1, 3000, vocabulary=400),
        "w" * 500,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        generate_text(2, 40_000, vocabulary=500),
        "W" * 500 + " never seen",
    ]
    config = ClassModelConfig(
        classes=6, word_units=20, ending_units=10, broadcast_words=broadcast_words
    )
    model = train_class_model(
        documents(spark, [(None, text) for text in train_texts]), config
    )

    counts = Counter(
        word for text in train_texts for word in [*split_on_whitespace(text), None]
    )
    expected = []
    for i, (text, unigram) in enumerate(zip(texts, unigram_scores(train_texts, texts))):
        transitions = pairwise(
            [0, *get_word_classes(model, split_on_whitespace(text)), 0]
        )
        score = sum(
            log10(
                model.transitions[prev, curr]
                * (counts[word] + 1)
                / model.class_sizes[curr]
            )
            for (prev, curr), word in zip(
                transitions, [*split_on_whitespace(text), None]
            )
        )
        expected.append((i // 2 or None, *unigram, score, 10 ** (-score / unigram[0])))
    docs_df = documents(
        spark,
        [(i // 2 or None, text, "x") for i, text in enumerate(texts)],
        row=pa.string(),
    )
    assert sorted_tuples(score_texts(docs_df, model).collect()) == [
        pytest.approx(row) for row in sorted_tuples(expected)
    ]


def test_learns_part_of_speech_classes_with_normalized_probabilities(spark):
    model = train_class_model(
        documents(spark, [(n, generate_sentences(n, 20)) for n in range(30)]),
        ClassModelConfig(classes=4),
    )
    learned_classes = [set(get_word_classes(model, words)) for words in PARTS_OF_SPEECH]
    assert sorted(map(sorted, learned_classes)) == [[1], [2], [3]]
    assert np.allclose(model.transitions.sum(axis=1), 1)
    assert sorted(model.class_sizes) == [30 + 1, 600 + 3 + 1, 600 + 3 + 1, 600 + 4 + 1]

    texts = ["the dog sees a cat hears", "hears cat a sees dog the"]
    fluent_row, reversed_row = (
        score_texts(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert fluent_row.unigram_score == pytest.approx(reversed_row.unigram_score)
    assert 20 * fluent_row.perplexity < reversed_row.perplexity


@pytest.mark.parametrize("broadcast_words", [10, 10_000])
def test_words_sharing_a_suffix_are_assigned_classes_by_context(spark, broadcast_words):
    same_suffix_words = ["thing", "duckling", "seeing"]
    train_texts = [
        f"{generate_sentences(n, 20)} thing cat sees a duckling likes the dog seeing"
        for n in range(30)
    ]
    train_texts += ["the king sees", "a duckling duckling", " ".join(same_suffix_words)]
    config = ClassModelConfig(classes=4, word_units=10, broadcast_words=broadcast_words)
    model = train_class_model(documents(spark, enumerate(train_texts)), config)
    texts = [" ".join(same_suffix_words), " ".join(reversed(same_suffix_words))]
    fluent_row, reversed_row = (
        score_texts(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert 20 * fluent_row.perplexity < reversed_row.perplexity

    counts = Counter(word for text in train_texts for word in [*text.split(), None])
    words = [*filter(None, counts), "ring"]
    word_to_class = dict(zip(words, get_word_classes(model, words))) | {None: 0}
    assert [word_to_class[word] for word in [*same_suffix_words, "king"]] == [
        word_to_class[word] for word in ["the", "cat", "sees", "cat"]
    ]
    class_sizes = [
        1
        + sum(
            count + bool(word)
            for word, count in counts.items()
            if word_to_class[word] == n
        )
        for n in range(4)
    ]
    assert model.class_sizes.tolist() == class_sizes
    transitions = [
        (word_to_class[prev_word], word_to_class[word], word)
        for prev_word, word in pairwise([None, *same_suffix_words, None])
    ]
    expected_score = sum(
        log10(model.transitions[prev, curr] * (counts[word] + 1) / class_sizes[curr])
        for prev, curr, word in transitions
    )
    assert fluent_row.score == pytest.approx(expected_score)


def test_exchange_clustering_converges_to_local_optimum():
    bigrams = (
        np.random.default_rng(1)
        .poisson(np.random.default_rng(2).exponential(3, (25, 25)))
        .astype(float)
    )

    def log_likelihood(classes):
        class_bigrams = count_class_bigrams(bigrams, classes, 5)
        joint, left, right = (
            (n * np.log(np.maximum(n, 1))).sum()
            for n in (class_bigrams, class_bigrams.sum(0), class_bigrams.sum(1))
        )
        return joint - left - right

    classes = exchange_clustering(bigrams, 5, sweeps=50)
    candidates = (
        np.where(np.arange(25) == unit, target, classes)
        for unit in range(1, 25)
        for target in range(1, 5)
    )
    assert max(map(log_likelihood, candidates)) <= log_likelihood(classes) + 1e-6
    assert (classes == 0).tolist() == [True] + [False] * 24


def test_reassign_classes_maximizes_likelihood_for_each_word():
    bigrams = (
        np.random.default_rng(1)
        .poisson(np.random.default_rng(2).exponential(0.4, (25, 25)))
        .astype(float)
    )
    classes = np.r_[0, 1 + np.arange(24) % 4]
    self_bigrams = bigrams.diagonal()

    def log_likelihood(unit, target):
        class_bigrams = count_class_bigrams(
            bigrams, np.where(np.arange(25) == unit, target, classes), 5
        )
        joint, left, right = (
            (n * np.log(np.maximum(n, 1))).sum()
            for n in (class_bigrams, class_bigrams.sum(0), class_bigrams.sum(1))
        )
        return joint - left - right

    off_diagonal = bigrams - np.diag(self_bigrams)
    membership = np.eye(5)[classes]
    context_counts = np.column_stack(
        [off_diagonal @ membership, off_diagonal.T @ membership, self_bigrams]
    )
    new_classes = reassign_classes(
        count_class_bigrams(bigrams, classes, 5), classes[1:], context_counts[1:]
    )
    assert new_classes.tolist() == [
        max(range(1, 5), key=lambda target: log_likelihood(unit, target))
        for unit in range(1, 25)
    ]


def test_exchange_clustering_keeps_current_class_on_ties():
    assert exchange_clustering(np.ones((7, 7)), 4, sweeps=3).tolist() == [
        0,
        1,
        2,
        3,
        1,
        2,
        3,
    ]


def test_handles_empty_input(spark):
    model = train_class_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    row = score_texts(documents(spark, [(1, "two words")]), model).first()
    assert (row.n_tokens, row.n_known, row.unigram_score) == (3, 0, 0) and isfinite(
        row.score
    )
