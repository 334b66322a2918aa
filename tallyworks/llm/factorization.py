"""A second-order factorization machine over sets of hashed terms (Rendle, 2010).

The log-odds of a set are ``bias + sum(w[i] x[i]) + sum over i < j of <v[i], v[j]> x[i] x[j]``. The
last sum lets two terms count for more, or less, together than they do apart.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BATCH_ROWS = 32
_EPOCHS = 2
_MIN_STEPS = 250
_WEIGHT_RATE = 4.0
_FACTOR_RATE = 1.0
_BIAS_RATE = 0.5
_DECAY = 1e-4


@dataclass
class FactorizationMachine:
    """``parameters`` has a column per entry of the sorted ``terms``: its weight, then its factors.

    A term's value x is its ``evidence``, plus a share that shrinks with the size of the set. The
    thousands of idle words in a long text therefore neither add up nor drown a telling one.
    """

    terms: np.ndarray
    evidence: np.ndarray
    parameters: np.ndarray
    bias: float

    def columns_of(self, terms: np.ndarray) -> np.ndarray:
        """Where the model keeps those of the terms that it knows."""
        places = np.searchsorted(self.terms, terms).astype(np.int32)
        inside = places < len(self.terms)
        return places[inside][self.terms[places[inside]] == terms[inside]]

    def probabilities(self, term_sets: Sequence[np.ndarray]) -> np.ndarray:
        """How likely each set is to be of class 1."""
        return _ForwardPass(
            self, [self.columns_of(terms) for terms in term_sets]
        ).probabilities


class _ForwardPass:
    """The model applied to a batch of rows, with the sums that its gradient needs."""

    def __init__(self, model: FactorizationMachine, rows: Sequence[np.ndarray]):
        sizes = np.array([len(row) for row in rows])
        self.columns = np.concatenate(rows)
        self.row_of = np.repeat(np.arange(len(rows)), sizes)
        self.values = model.evidence[self.columns] + 0.5 / np.sqrt(sizes[self.row_of])
        self.products = model.parameters.take(self.columns, axis=1) * self.values
        self.sums = np.stack(
            [np.bincount(self.row_of, row, len(rows)) for row in self.products]
        )
        squares = np.bincount(
            self.row_of, np.square(self.products[1:]).sum(axis=0), len(rows)
        )
        pairs = (np.square(self.sums[1:]).sum(axis=0) - squares) / 2
        self.probabilities = (1 + np.tanh((model.bias + self.sums[0] + pairs) / 2)) / 2

    def gradient(self, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The columns that the batch touches, and the slope of its log loss in each of them."""
        slopes = self.sums.take(self.row_of, axis=1) - self.products
        slopes[0] = 1
        slopes *= errors[self.row_of] * self.values
        touched, places = np.unique(self.columns, return_inverse=True)
        return touched, np.stack([np.bincount(places, row) for row in slopes])


def _compute_evidence(
    positives: np.ndarray, totals: np.ndarray, base_rate: float
) -> np.ndarray:
    """From 0 to 1: how far the share of class 1 among a term's rows surely exceeds the base rate.

    The share is taken at the lower end of its Wilson interval of two standard deviations.
    """
    spread = np.sqrt(positives * (1 - positives / totals) + 1)
    share = (positives + 2 - 2 * spread) / (totals + 4)
    return (((share - base_rate).clip(0) / (1 - base_rate)) ** 1.5).astype(np.float32)


def fit(
    term_sets: Sequence[np.ndarray], labels: np.ndarray, factors: int
) -> FactorizationMachine:
    """Minimise log loss by AdaGrad. Equal input gives an equal model; none gives even odds.

    Each set holds distinct uint32 hashes. A term that only one set has teaches nothing.
    """
    random = np.random.default_rng(0)
    terms, totals = np.unique(
        np.concatenate([np.uint32([]), *term_sets]), return_counts=True
    )
    terms = terms[totals > 1]
    totals = totals[totals > 1]
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    parameters = random.standard_normal((1 + factors, len(terms)), np.float32) / 10
    parameters[0] = 0
    bias = np.log(base_rate / (1 - base_rate))
    model = FactorizationMachine(terms, np.zeros(len(terms)), parameters, bias)

    rows = [model.columns_of(row) for row in term_sets]
    positives = np.zeros(len(terms))
    for index in np.flatnonzero(labels):
        positives[rows[index]] += 1
    model.evidence = _compute_evidence(positives, totals, base_rate)

    steps = max(_MIN_STEPS, _EPOCHS * len(rows) // _BATCH_ROWS) if rows else 0
    rates = np.array([[_WEIGHT_RATE]] + [[_FACTOR_RATE]] * factors)
    travelled = np.ones_like(parameters)
    bias_travelled = 1.0
    for batch in np.resize(random.permutation(len(rows)), (steps, _BATCH_ROWS)):
        applied = _ForwardPass(model, [rows[index] for index in batch])
        errors = applied.probabilities - labels[batch]
        touched, slopes = applied.gradient(errors)
        before = parameters.take(touched, axis=1)
        slopes = slopes + _DECAY * before
        travelled[:, touched] = so_far = travelled.take(touched, axis=1) + np.square(
            slopes
        )
        parameters[:, touched] = before - rates * slopes / np.sqrt(so_far)
        bias_travelled += errors.sum() ** 2
        model.bias -= _BIAS_RATE * errors.sum() / np.sqrt(bias_travelled)
    return model
