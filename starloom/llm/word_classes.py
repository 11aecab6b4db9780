"""Exchange clustering of words for a class-based bigram model.

See Brown et al., "Class-Based n-gram Models of Natural Language" (1992), and Martin, Liermann and
Ney, "Algorithms for Bigram and Trigram Word Clustering" (1998). Each word in turn is reassigned to
the class that maximises the corpus likelihood. Word 0 is the end-of-text marker and the only member
of class 0.
"""

import numpy as np

_SWEEPS = 10


def exchange_clustering(bigram_counts: np.ndarray, num_classes: int) -> np.ndarray:
    """Return the class of each word, given a square matrix of bigram counts."""
    transposed_counts = bigram_counts.T.copy()
    word_counts = bigram_counts.sum(axis=1)
    assignments = np.append(
        0, np.arange(len(bigram_counts) - 1) % (num_classes - 1) + 1
    )
    class_bigrams = count_class_bigrams(bigram_counts, assignments, num_classes)
    for _ in range(_SWEEPS):
        prev_assignments = assignments.copy()
        for word in np.flatnonzero(word_counts[1:]) + 1:
            next_counts, prev_counts = (
                np.bincount(assignments, m[word], num_classes)
                for m in (bigram_counts, transposed_counts)
            )
            self_count = bigram_counts[word, word]
            next_counts[assignments[word]] -= self_count
            prev_counts[assignments[word]] -= self_count
            _update_class_counts(
                class_bigrams,
                assignments[word],
                -next_counts,
                -prev_counts,
                -self_count,
            )
            assignments[word] = (
                1
                + _log_likelihood_gains(
                    class_bigrams,
                    next_counts,
                    prev_counts,
                    self_count,
                    word_counts[word],
                )[1:].argmax()
            )
            _update_class_counts(
                class_bigrams, assignments[word], next_counts, prev_counts, self_count
            )
        if np.array_equal(prev_assignments, assignments):
            break
    return assignments


def count_class_bigrams(
    bigram_counts: np.ndarray, assignments: np.ndarray, num_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    one_hot = np.eye(num_classes)[assignments]
    return one_hot.T @ bigram_counts @ one_hot


def find_best_classes(
    class_bigrams: np.ndarray, next_counts: np.ndarray, prev_counts: np.ndarray
) -> np.ndarray:
    """Run one exchange step for a batch of words, given their next- and previous-class counts.

    Intended for words that are too rare to change `class_bigrams` much and can therefore be
    reassigned independently.
    """
    joint_probs = (class_bigrams + 0.5) / (class_bigrams + 0.5).sum()
    pmi = np.log(
        joint_probs / np.outer(joint_probs.sum(axis=1), joint_probs.sum(axis=0))
    )
    return 1 + (next_counts @ pmi.T + prev_counts @ pmi)[:, 1:].argmax(axis=1)


def _update_class_counts(
    class_bigrams: np.ndarray,
    class_id: int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: float,
) -> None:
    class_bigrams[class_id] += next_counts
    class_bigrams[:, class_id] += prev_counts
    class_bigrams[class_id, class_id] += self_count


def _log_likelihood_gains(
    class_bigrams: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: float,
    word_count: float,
) -> np.ndarray:
    """Return the change in log-likelihood from adding a currently unassigned word to each class."""
    baseline = _x_log_x(class_bigrams)
    diagonal = class_bigrams.diagonal()
    class_totals = class_bigrams.sum(axis=1) + prev_counts
    row_gains = (_x_log_x(class_bigrams + next_counts) - baseline).sum(axis=1)
    column_gains = (_x_log_x(class_bigrams + prev_counts[:, None]) - baseline).sum(
        axis=0
    )
    double_counted = (
        _x_log_x(diagonal + next_counts)
        + _x_log_x(diagonal + prev_counts)
        - baseline.diagonal()
    )
    diagonal_correction = (
        _x_log_x(diagonal + next_counts + prev_counts + self_count) - double_counted
    )
    return (
        row_gains
        + column_gains
        + diagonal_correction
        - 2 * (_x_log_x(class_totals + word_count) - _x_log_x(class_totals))
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
