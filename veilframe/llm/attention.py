"""Gated attention over a bag of passages (Ilse et al., "Attention-based Deep Multiple Instance Learning", 2018).

A passage is encoded as h = tanh(Wx + Qe + b), where x holds its shape features and e is the sum of its word embeddings.
Its attention weight is the softmax, within its bag, of w . (tanh(Vh) * sigmoid(Uh)). The bag score is
sigmoid(c . z + d), where z is the attention-weighted sum of the passage encodings h.
"""

from typing import NamedTuple

import numpy as np

from veilframe.llm.batches import sizes_to_offsets, parent_indices, concat_ranges
from veilframe.llm.passages import NUM_SHAPE_FEATURES, WORD_BUCKETS

_EMBEDDING_DIM = 2
_ENCODING_DIM = 32
_ATTENTION_DIM = 16
_BAGS_PER_BATCH = 64
_STEPS_PER_CHECK = 100
_LEARNING_RATE = 0.01
_REGULARIZATION_STRENGTH = 0.003
_WORD_PRIOR = 200.0  # L2 prior on embeddings; keeps rare words from overfitting when there are few labels
_MIN_FEATURE_SCALE = (
    0.05  # Avoids amplifying near-constant features during standardization
)


class Network(NamedTuple):
    """Model parameters: the word embeddings (one per column), followed by W, Q, b, V, U, w, c and d."""

    word_vectors: np.ndarray
    encoder: np.ndarray
    word_encoder: np.ndarray
    encoder_bias: np.ndarray
    value: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    """Forward-pass outputs. Per passage: e, h, both gate branches and the attention weight. Per bag: z and logit."""

    wording: np.ndarray
    encoded: np.ndarray
    value: np.ndarray
    gate: np.ndarray
    weights: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def forward(
    network: Network, passages: np.ndarray, bag_sizes: np.ndarray
) -> Activations:
    """Run the forward pass on bags of ``bag_sizes`` consecutive passages. Bags must be non-empty."""
    starts = sizes_to_offsets(bag_sizes)[:-1]
    bag_idx = parent_indices(bag_sizes)
    embedded = network.word_vectors.take(passages["words"], axis=1).sum(axis=2).T
    encoded = np.tanh(
        passages["shape"] @ network.encoder
        + embedded @ network.word_encoder
        + network.encoder_bias
    )
    value = np.tanh(encoded @ network.value)
    gate = sigmoid(encoded @ network.gate)
    scores = (value * gate) @ network.attention
    weights = np.exp(scores - np.maximum.reduceat(scores, starts)[bag_idx])
    weights /= np.add.reduceat(weights, starts)[bag_idx]
    pooled = np.add.reduceat(weights[:, None] * encoded, starts)
    return Activations(
        embedded,
        encoded,
        value,
        gate,
        weights,
        pooled,
        pooled @ network.output + network.output_bias,
    )


def loss_and_gradient(
    network: Network, passages: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> tuple[float, Network]:
    """Return the mean cross-entropy loss over the bags and its gradient."""
    embedded, encoded, value, gate, weights, pooled, logits = forward(
        network, passages, bag_sizes
    )
    bag_idx = parent_indices(bag_sizes)
    d_logits = (sigmoid(logits) - labels) / len(labels)
    d_passage = weights * d_logits[bag_idx]
    d_scores = d_passage * ((encoded - pooled[bag_idx]) @ network.output)
    d_product = np.outer(d_scores, network.attention)
    d_value = d_product * gate * (1 - value**2)
    d_gate = d_product * value * gate * (1 - gate)
    d_encoded = (
        np.outer(d_passage, network.output)
        + d_value @ network.value.T
        + d_gate @ network.gate.T
    )
    d_preactivation = d_encoded * (1 - encoded**2)
    passage_idx, word_pos = np.nonzero(passages["words"])
    d_embedded = network.word_encoder @ d_preactivation.T
    gradient = Network(
        np.array(
            [
                np.bincount(
                    passages["words"][passage_idx, word_pos],
                    row[passage_idx],
                    WORD_BUCKETS,
                )
                for row in d_embedded
            ]
        ),
        passages["shape"].T @ d_preactivation,
        embedded.T @ d_preactivation,
        d_preactivation.sum(axis=0),
        encoded.T @ d_value,
        encoded.T @ d_gate,
        (value * gate).T @ d_scores,
        pooled.T @ d_logits,
        d_logits.sum(keepdims=True),
    )
    return float(np.mean(np.logaddexp(0, logits) - labels * logits)), gradient


def init_network(rng: np.random.Generator) -> Network:
    """Initialize a network with zero word embeddings that scores every bag 0.5."""

    def init_weights(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, fan_out))

    return Network(
        word_vectors=np.zeros((_EMBEDDING_DIM, WORD_BUCKETS)),
        encoder=init_weights(NUM_SHAPE_FEATURES, _ENCODING_DIM),
        word_encoder=init_weights(_EMBEDDING_DIM, _ENCODING_DIM) / 10,
        encoder_bias=np.zeros(_ENCODING_DIM),
        value=init_weights(_ENCODING_DIM, _ATTENTION_DIM),
        gate=init_weights(_ENCODING_DIM, _ATTENTION_DIM),
        attention=np.zeros(_ATTENTION_DIM),
        output=np.zeros(_ENCODING_DIM),
        output_bias=np.zeros(1),
    )


def fit(
    passages: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    seed: int,
    tolerance: float,
) -> Network:
    """Minimize the L2-regularized cross-entropy with Adam.

    The learning rate is halved at each check where the mean loss has not improved on the best so far by ``tolerance``.
    Training stops after five halvings.
    """
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    if not len(labels):
        return network
    passages = passages.copy()
    starts = sizes_to_offsets(bag_sizes)
    mean = passages["shape"].mean(axis=0)
    scale = passages["shape"].std(axis=0) + _MIN_FEATURE_SCALE
    passages["shape"] = (passages["shape"] - mean) / scale
    momenta, variances = ([np.zeros_like(param) for param in network] for _ in range(2))
    penalties = dict.fromkeys(
        ["encoder", "word_encoder", "output"], _REGULARIZATION_STRENGTH
    )
    penalties["word_vectors"] = _WORD_PRIOR / len(labels)
    lr, best_loss, step = _LEARNING_RATE, np.inf, 0
    while lr > _LEARNING_RATE / 2**5:
        mean_loss = 0.0
        for step in range(step + 1, step + 1 + _STEPS_PER_CHECK):
            bag_idx = rng.choice(
                len(labels), min(len(labels), _BAGS_PER_BATCH), replace=False
            )
            batch = passages[concat_ranges(starts[bag_idx], bag_sizes[bag_idx])]
            loss, gradient = loss_and_gradient(
                network, batch, bag_sizes[bag_idx], labels[bag_idx]
            )
            mean_loss += loss / _STEPS_PER_CHECK
            for name, param, grad, momentum, variance in zip(
                Network._fields, network, gradient, momenta, variances
            ):
                grad = grad + penalties.get(name, 0) * param
                momentum += 0.1 * (grad - momentum)
                variance += 0.001 * (grad**2 - variance)
                param -= (
                    lr
                    * momentum
                    / (1 - 0.9**step)
                    / (np.sqrt(variance / (1 - 0.999**step)) + 1e-8)
                )
        lr = lr if mean_loss < best_loss - tolerance else lr / 2
        best_loss = min(best_loss, mean_loss)
    encoder = network.encoder / scale[:, None]
    return network._replace(
        encoder=encoder, encoder_bias=network.encoder_bias - mean @ encoder
    )
