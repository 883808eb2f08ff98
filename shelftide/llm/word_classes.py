"""Word clustering with the exchange algorithm.

Based on Martin, Liermann and Ney, "Algorithms for Bigram and Trigram Word Clustering" (1998).
"""

import numpy as np


def exchange_clustering(
    bigrams: np.ndarray, class_count: int, sweeps: int
) -> np.ndarray:
    """Assign a class to each token in a square matrix of bigram counts. Class 0 is reserved for token 0.

    Each token in turn moves to the class that maximizes the likelihood of the class bigram model,
    until convergence or for at most ``sweeps`` passes. On a tie, a token keeps its current class.
    """
    classes = np.r_[0, 1 + np.arange(len(bigrams) - 1) % (class_count - 1)]
    class_bigrams = count_class_bigrams(bigrams, classes, class_count)
    token_counts = bigrams.sum(axis=1)
    for _ in range(sweeps):
        previous_classes = classes.copy()
        for token in np.flatnonzero(token_counts[1:]) + 1:
            old_class = classes[token]
            self_loops = bigrams[token, token]
            following = np.bincount(classes, bigrams[token], class_count)
            preceding = np.bincount(classes, bigrams[:, token], class_count)
            following[old_class] -= self_loops
            preceding[old_class] -= self_loops
            _add(class_bigrams, old_class, -following, -preceding, -self_loops)
            classes[token] = _best_class(
                class_bigrams, old_class, following, preceding, self_loops
            )
            _add(class_bigrams, classes[token], following, preceding, self_loops)
        if np.array_equal(classes, previous_classes):
            break
    return classes


def reassign_classes(
    class_bigrams: np.ndarray, old_classes: np.ndarray, neighbor_counts: np.ndarray
) -> np.ndarray:
    """Return the best class for each word, holding all other assignments fixed.

    A word's row in ``neighbor_counts`` holds the counts of the classes that follow it, then of those
    that precede it, and finally its self-loop count (how often it follows itself). Most rows are
    sparse, so only nonzero entries are processed.
    """
    class_count = len(class_bigrams)
    word_indices = np.arange(len(old_classes))
    following = neighbor_counts[:, :class_count]
    preceding = neighbor_counts[:, class_count:-1]
    self_loops = neighbor_counts[:, -1]
    diagonal_deltas = following + preceding + self_loops[:, None]
    gains, (word, neighbor) = np.zeros(diagonal_deltas.shape), np.nonzero(
        diagonal_deltas
    )
    delta = diagonal_deltas[word, neighbor]
    gains[word, neighbor] = _x_log_x_delta(
        class_bigrams[neighbor, neighbor] - delta * (neighbor == old_classes[word]),
        delta,
    )
    for matrix, outgoing, incoming in (
        (class_bigrams, following, preceding),
        (class_bigrams.T, preceding, following),
    ):
        word, neighbor = np.nonzero(outgoing)
        entries = np.arange(len(word))
        delta = outgoing[word, neighbor]
        is_old_class = neighbor == old_classes[word]
        counts_without_word = matrix.T[neighbor]
        counts_without_word[entries, old_classes[word]] -= delta
        counts_without_word[is_old_class] -= incoming[word[is_old_class]]
        terms = _x_log_x_delta(counts_without_word, delta[:, None])
        terms[entries, neighbor] = 0
        unique_words, start_offsets = np.unique(word, return_index=True)
        gains[unique_words] += np.add.reduceat(terms, start_offsets)

        class_totals = matrix.sum(axis=1)
        word_counts = outgoing.sum(axis=1) + self_loops
        unique_counts, inverse = np.unique(word_counts, return_inverse=True)
        losses = _x_log_x_delta(class_totals, unique_counts[:, None])[inverse]
        losses[word_indices, old_classes] = _x_log_x_delta(
            class_totals[old_classes] - word_counts, word_counts
        )
        gains -= losses
    best = 1 + gains[:, 1:].argmax(axis=1)
    return np.where(
        gains[word_indices, best]
        > gains[word_indices, old_classes] + 1e-9 * word_counts,
        best,
        old_classes,
    )


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, class_count: int
) -> np.ndarray:
    """Aggregate token bigram counts into a matrix of class bigram counts."""
    membership = np.eye(class_count)[classes]
    return membership.T @ bigrams @ membership


def _best_class(
    class_bigrams: np.ndarray,
    old_class: int,
    following: np.ndarray,
    preceding: np.ndarray,
    self_loops: float,
) -> int:
    gains = _log_likelihood_gains(class_bigrams, following, preceding, self_loops)
    best = 1 + gains[1:].argmax()
    return (
        best
        if gains[best] > gains[old_class] + 1e-9 * (following.sum() + self_loops)
        else old_class
    )


def _add(
    class_bigrams: np.ndarray,
    class_id: int,
    following: np.ndarray,
    preceding: np.ndarray,
    self_loops: float,
) -> None:
    class_bigrams[class_id] += following
    class_bigrams[:, class_id] += preceding
    class_bigrams[class_id, class_id] += self_loops


def _log_likelihood_gains(
    class_bigrams: np.ndarray,
    following: np.ndarray,
    preceding: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the change in log likelihood from adding a token with these neighbor counts to each class."""
    baseline = _x_log_x(class_bigrams)
    row_gains = _x_log_x(class_bigrams + following) - baseline
    column_gains = _x_log_x(class_bigrams + preceding[:, None]) - baseline
    np.fill_diagonal(
        row_gains,
        _x_log_x(class_bigrams.diagonal() + following + preceding + self_loops)
        - baseline.diagonal(),
    )
    np.fill_diagonal(column_gains, 0)
    gains = row_gains.sum(axis=1) + column_gains.sum(axis=0)
    for totals, delta in (
        (class_bigrams.sum(axis=1) + preceding, following),
        (class_bigrams.sum(axis=0) + following, preceding),
    ):
        gains -= _x_log_x(totals + delta.sum() + self_loops) - _x_log_x(totals)
    return gains


def _x_log_x_delta(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
    """Return the increase in ``x log x`` when ``counts`` grows by ``delta``, numerically stable for large counts."""
    return delta * np.log(np.maximum(counts + delta, 1)) + counts * np.log1p(
        delta / np.maximum(counts, 1)
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
