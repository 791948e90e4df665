"""A binary linear-chain conditional random field (CRF) over concatenated sequences."""

from typing import NamedTuple

import numpy as np

from lakesluice.llm.support.fitting import minimise


class LinearChainCRF(NamedTuple):
    """Parameters of a binary linear-chain CRF.

    The emission score for label 1 is ``features @ weights + bias``, and ``transitions[a, b]`` is
    the score for a transition from label a to label b.
    """

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 at each position, given its whole sequence's features."""
        emissions = features @ self.weights + self.bias
        return forward_backward(emissions, self.transitions, offsets)[1][:, 1].sum(
            axis=0
        )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the log partition function and the pairwise marginals.

    Entry ``[a, b, i]`` is the probability of labels a and b at positions i - 1 and i. The first
    position of a sequence has no transition, which makes it independent of the previous sequence.
    """
    factors = np.exp(transitions)[:, :, None] * np.ones(len(emissions))
    factors[:, :, ~_continuation_mask(offsets)] = 1
    log_scale = np.logaddexp(0, emissions)
    factors *= np.exp(np.stack([-log_scale, emissions - log_scale]))

    max_length = np.diff(offsets).max(initial=0)
    uniform = np.full((2, 1), 0.5)
    forward = _cumulative_matrix_products(factors, max_length).sum(axis=0)
    backward = _cumulative_matrix_products(
        factors.transpose(1, 0, 2)[:, :, ::-1], max_length
    ).sum(axis=0)
    forward_pairs = np.hstack([uniform, forward])[:, None, :-1] * factors
    joint = forward_pairs * np.hstack([backward[:, ::-1], uniform])[None, :, 1:]
    return (
        log_scale + np.log(forward_pairs.sum(axis=(0, 1)))
    ).sum(), joint / joint.sum(axis=(0, 1))


def _cumulative_matrix_products(factors: np.ndarray, max_length: int) -> np.ndarray:
    """Return the product of the last ``max_length`` or more 2x2 factors at each position.

    Products are normalised to sum to 1. The prefix scan doubles its span at each step, so even a
    text with a million lines needs only twenty vectorised steps.
    """
    products = factors / factors.sum(axis=(0, 1))
    span = 1
    while span < max_length:
        left = products[:, :, :-span]
        right = products[:, :, span:]
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, span:] = combined / combined.sum(axis=(0, 1))
        span *= 2
    return products


def _continuation_mask(offsets: np.ndarray) -> np.ndarray:
    is_continuation = np.ones(offsets[-1] + 1, bool)
    is_continuation[offsets] = False
    return is_continuation[:-1]


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    penalty: float,
    steps: int,
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional log-likelihood with L2 regularisation ``penalty``."""
    n_samples = max(1, len(labels))
    feature_means = features.sum(axis=0, dtype=float) / n_samples
    centred = features - feature_means
    is_continuation = _continuation_mask(offsets)
    transition_counts = np.bincount(
        (2 * np.roll(labels, 1) + labels)[is_continuation], minlength=4
    )

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = centred @ params[5:] + params[4]
        log_partition, pair_marginals = forward_backward(
            emissions, params[:4].reshape(2, 2), offsets
        )
        residuals = pair_marginals[:, 1].sum(axis=0) - labels
        gradient = np.hstack(
            [
                (pair_marginals @ is_continuation).ravel() - transition_counts,
                residuals.sum(),
                residuals @ centred,
            ]
        )
        loss = (
            log_partition
            - emissions @ labels
            - transition_counts @ params[:4]
            + penalty * params @ params
        )
        return loss / n_samples, (gradient + 2 * penalty * params) / n_samples

    params = minimise(compute_loss_and_gradient, np.zeros(5 + features.shape[1]), steps)
    return LinearChainCRF(
        params[5:], params[4] - feature_means @ params[5:], params[:4].reshape(2, 2)
    )
