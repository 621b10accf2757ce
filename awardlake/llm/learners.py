"""Small classifiers that are fitted on a bounded sample and then sent to the executors."""

from dataclasses import dataclass

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def _prior_logit(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted oblivious trees (one split per level), trained with logistic loss."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int = 40,
        depth: int = 3,
        learning_rate: float = 0.3,
        n_bins: int = 64,
    ) -> "BoostedTrees":
        n_features = samples.shape[1]
        base_logit = _prior_logit(labels)
        bin_edges = np.array([_bin_edges(column, n_bins) for column in samples.T])
        binned = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        model = cls(
            base_logit,
            np.zeros((trees, depth), int),
            np.zeros((trees, depth)),
            np.zeros((trees, 1 << depth)),
        )
        logits = np.full(len(samples), base_logit)
        for tree in range(trees):
            probabilities, leaf_indices = sigmoid(logits), np.zeros(len(samples), int)
            derivatives = labels - probabilities, probabilities * (1 - probabilities)
            for level in range(depth):
                hist_indices = (
                    (leaf_indices[:, None] * n_features + np.arange(n_features))
                    * n_bins
                    + binned
                ).ravel()
                gradient, hessian = (
                    np.bincount(
                        hist_indices,
                        np.repeat(derivative, n_features),
                        n_features * n_bins << level,
                    )
                    .reshape(-1, n_features, n_bins)
                    .cumsum(2)
                    for derivative in derivatives
                )
                right_gains = (gradient[..., -1:] - gradient) ** 2 / (
                    hessian[..., -1:] - hessian + 1
                )
                gains = (gradient**2 / (hessian + 1) + right_gains).sum(0)[:, :-1]
                feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
                model.features[tree, level], model.thresholds[tree, level] = (
                    feature,
                    bin_edges[feature, split_bin],
                )
                leaf_indices += (binned[:, feature] > split_bin) << level
            gradient, hessian = (
                np.bincount(leaf_indices, derivative, 1 << depth)
                for derivative in derivatives
            )
            model.leaves[tree] = learning_rate * gradient / (hessian + 1)
            logits += model.leaves[tree, leaf_indices]
        return model

    def logits(self, samples: np.ndarray) -> np.ndarray:
        trees, depth = self.features.shape
        leaf_indices = (samples[:, self.features] > self.thresholds) @ (
            1 << np.arange(depth)
        )
        return self.base + self.leaves[np.arange(trees), leaf_indices].sum(1)


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges between distinct values, so that a mostly zero column keeps its resolution."""
    values = np.unique(column).astype(float)
    midpoints = (
        (values[1:] + values[:-1]) / 2 if len(values) > 1 else np.array([np.inf])
    )
    return midpoints[np.linspace(0, len(midpoints) - 1, n_bins - 1).round().astype(int)]


@dataclass(frozen=True)
class Isotonic:
    """Isotonic regression from scores to probabilities, fitted with the pool adjacent violators algorithm."""

    scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Isotonic":
        unique_scores, inverse = np.unique(scores, return_inverse=True)
        pools = []
        for score, positives, count in zip(
            unique_scores, np.bincount(inverse, labels), np.bincount(inverse)
        ):
            min_score = score
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                min_score, _, prev_positives, prev_count = pools.pop()
                positives = positives + prev_positives
                count = count + prev_count
            pools.append((min_score, score, positives, count))
        pool_stats = np.array(pools or [(0, 0, 0, 1)], float)
        return cls(
            pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)
        )

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardised inputs, one ReLU hidden layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        hidden_size: int = 32,
        steps: int = 1500,
        learning_rate: float = 3e-3,
        weight_decay: float = 1e-3,
    ) -> "Network":
        """Train with Adam on mini-batches of 128. With fewer than two classes, predict the prior log-odds."""
        n_features = samples.shape[1]
        rng = np.random.RandomState(0)
        hidden_weights = rng.normal(0, n_features**-0.5, (n_features, hidden_size))
        weights = [
            hidden_weights,
            np.zeros(hidden_size),
            np.zeros(hidden_size),
            np.array([_prior_logit(labels)]),
        ]
        if len(np.unique(labels)) < 2:
            return cls(np.zeros(n_features), np.ones(n_features), weights)

        network = cls(samples.mean(0), samples.std(0) + 1e-4, weights)
        exp_avg = [0.0] * len(weights)
        exp_avg_sq = [0.0] * len(weights)
        for step in range(1, steps + 1):
            batch_indices = rng.randint(len(samples), size=128)
            inputs, activations, logits = network._forward(samples[batch_indices])
            output_grad = (sigmoid(logits) - labels[batch_indices]) / len(batch_indices)
            hidden_grad = np.outer(output_grad, weights[2]) * (activations > 0)
            gradients = (
                inputs.T @ hidden_grad + weight_decay * hidden_weights,
                hidden_grad.sum(0),
                activations.T @ output_grad + weight_decay * weights[2],
                output_grad.sum(),
            )
            for index, gradient in enumerate(gradients):
                exp_avg[index] = 0.9 * exp_avg[index] + 0.1 * gradient
                exp_avg_sq[index] = 0.999 * exp_avg_sq[index] + 0.001 * gradient**2
                denominator = np.sqrt(exp_avg_sq[index] / (1 - 0.999**step)) + 1e-8
                weights[index] -= (
                    learning_rate
                    * (1 - step / steps)
                    * exp_avg[index]
                    / (1 - 0.9**step)
                    / denominator
                )
        return network

    def _forward(
        self, samples: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        inputs = (samples - self.centre) / self.scale
        activations = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, activations, activations @ output_weights + output_bias

    def logits(self, samples: np.ndarray) -> np.ndarray:
        return self._forward(samples)[2]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the scaling temperature that minimises log loss on held-out samples (Guo et al., 2017).

    Platt's smoothed targets keep it from collapsing to zero when every sample is classified correctly.
    """
    if len(np.unique(labels)) < 2:
        return 1.0
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )

    def log_loss(temperature: float) -> float:
        return (
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        ).sum()

    return float(min(np.geomspace(0.05, 20, 241), key=log_loss))
