"""A second-order factorization machine (Rendle, 2010) for sparse rows and binary labels."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from strataweave.llm.buffers import lengths_to_offsets, concat_ranges

# A feature is significant if its positive count exceeds chance by this many standard deviations. A
# lower threshold would accept every term seen in a single positive row, causing overfitting.
_SIGNIFICANCE_Z_SCORE = 3


class SparseRows(NamedTuple):
    """A CSR matrix: row `i` spans `offsets[i]:offsets[i + 1]` of `columns` and `values`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        positions = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.columns[positions], self.values[positions]
        )

    def per_cell(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per stored entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets), axis=0)

    def per_row(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row, returning zero for empty rows."""
        non_empty = np.diff(self.offsets) > 0
        sums = np.zeros((len(non_empty), *entry_values.shape[1:]), entry_values.dtype)
        sums[non_empty] = np.add.reduceat(entry_values, self.offsets[:-1][non_empty])
        return sums


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch AdaGrad on the logistic loss."""

    factors: int = 4
    steps: int = 300
    batch_rows: int = 64
    weight_rate: float = 40.0
    factor_rate: float = 0.1
    factor_decay: float = 0.05
    seed: int = 0


class FactorizationMachine(NamedTuple):
    """The log odds of a row x are bias + sum of w_i x_i + sum over i < j of <v_i, v_j> x_i x_j."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities and, per entry, the sum of v_j x_j over the rest of its row."""
        scaled = self.factors.take(rows.columns, axis=0) * rows.values[:, None]
        other_sums = rows.per_cell(rows.per_row(scaled)) - scaled
        terms = (
            self.weights[rows.columns] * rows.values
            + np.einsum("ij,ij->i", scaled, other_sums) / 2
        )
        return (
            1 + np.tanh((self.bias + rows.per_row(terms.astype(np.float64))) / 2)
        ) / 2, other_sums

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]


def _compute_feature_relevance(
    rows: SparseRows, labels: np.ndarray, width: int
) -> np.ndarray:
    """Score how far each feature's positive rate exceeds the base rate; 0 if not significant."""
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    counts = np.bincount(rows.columns, minlength=width)
    positives = np.bincount(rows.columns[rows.per_cell(labels > 0)], minlength=width)
    excess = (
        positives
        - base_rate * counts
        - _SIGNIFICANCE_Z_SCORE * np.sqrt(base_rate * (1 - base_rate) * counts)
    )
    return (np.maximum(excess, 0) / (counts + 2)).astype(np.float32)


def _apply_adagrad_step(
    params: np.ndarray,
    accumulator: np.ndarray,
    indices: np.ndarray,
    grad: np.ndarray,
    learning_rate: np.ndarray,
) -> None:
    grad = grad.astype(params.dtype)
    accumulator[indices] = sum_squares = accumulator.take(indices, axis=0) + grad**2
    params[indices] = params.take(indices, axis=0) - learning_rate * grad / np.sqrt(
        sum_squares
    )


def fit_factorization_machine(
    rows: SparseRows, labels: np.ndarray, width: int, config: TrainingConfig
) -> FactorizationMachine:
    """Fit a model to 0/1 labels. With no training rows, it predicts label 1 as always unlikely.

    Each weight's learning rate is proportional to its feature's relevance, so noisy terms do not
    overwhelm the few informative ones. Factors are updated for all features, since two terms that
    are uninformative on their own may have a predictive interaction.
    """
    rng = np.random.default_rng(config.seed)
    model = FactorizationMachine(
        np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 2)]),
        np.zeros(width, np.float32),
        0.01 * rng.standard_normal((width, config.factors), np.float32),
    )
    accumulators = FactorizationMachine(*(np.full_like(param, 1e-3) for param in model))
    weight_rates = config.weight_rate * _compute_feature_relevance(rows, labels, width)
    for _ in range(config.steps if len(labels) else 0):
        batch_indices = rng.choice(
            len(labels), min(len(labels), config.batch_rows), replace=False
        )
        batch = rows.take(batch_indices)
        probabilities, other_sums = model._forward(batch)
        errors = probabilities - labels[batch_indices]
        entry_grads = batch.per_cell(errors) * batch.values
        active_columns, inverse = np.unique(batch.columns, return_inverse=True)
        grads = np.stack(
            [np.bincount(inverse, entry_grads * scale) for scale in (1, *other_sums.T)],
            axis=1,
        )
        factor_grads = grads[:, 1:] + config.factor_decay * model.factors.take(
            active_columns, axis=0
        )
        _apply_adagrad_step(model.bias, accumulators.bias, 0, errors.sum(), 0.5)
        _apply_adagrad_step(
            model.weights,
            accumulators.weights,
            active_columns,
            grads[:, 0],
            weight_rates[active_columns],
        )
        _apply_adagrad_step(
            model.factors,
            accumulators.factors,
            active_columns,
            factor_grads,
            config.factor_rate,
        )
    return model
