"""Character tagger in numpy: a bidirectional LSTM whose label scores are tied together by a CRF.

Arrays are (time, window, ...). Every window has the same length; shorter text is padded.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_parameters(n_chars: int, n_labels: int, hidden: int, seed: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    small = lambda *shape: (rng.standard_normal(shape) * 0.15).astype(np.float32)
    p = {"label": small(2 * hidden, n_labels), "label_bias": np.zeros(n_labels, np.float32),
         "move": np.zeros((n_labels, n_labels), np.float32), "first": np.zeros(n_labels, np.float32)}
    for way in ("right", "left"):
        p |= {f"{way}_in": small(n_chars, 4 * hidden), f"{way}_state": small(hidden, 4 * hidden)}
        p[f"{way}_in"][:, hidden : 2 * hidden] += 0.5  # forget gates start half open
    return p


def _lstm(chars: np.ndarray, w_in: np.ndarray, w_state: np.ndarray) -> tuple[np.ndarray, list]:
    """States (time, window, hidden) and what the backward pass needs. Gates: input, forget, output, new value."""
    hidden = len(w_state)
    h = c = np.zeros((chars.shape[1], hidden), w_in.dtype)
    states, steps = [], []
    for x in chars:
        z = w_in[x] + h @ w_state
        gates, new = _sigmoid(z[:, : 3 * hidden]), np.tanh(z[:, 3 * hidden :])
        i, f, o = gates[:, :hidden], gates[:, hidden : 2 * hidden], gates[:, 2 * hidden :]
        before = (h, c)
        c = f * c + i * new
        squashed = np.tanh(c)
        h = o * squashed
        states.append(h)
        steps.append((before, i, f, o, new, squashed))
    return np.stack(states), steps


def _lstm_gradient(chars, w_in, w_state, steps, d_states) -> tuple[np.ndarray, np.ndarray]:
    d_z = np.empty((*chars.shape, w_in.shape[1]), w_in.dtype)
    d_w_state = np.zeros_like(w_state)
    d_h = d_c = 0.0
    for t in range(len(chars) - 1, -1, -1):
        (h, c), i, f, o, new, squashed = steps[t]
        d_h = d_h + d_states[t]
        d_c = d_c + d_h * o * (1 - squashed**2)
        d_z[t] = np.concatenate([d_c * new * i * (1 - i), d_c * c * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - new**2)], axis=1)
        d_w_state += h.T @ d_z[t]
        d_h, d_c = d_z[t] @ w_state.T, d_c * f
    one_hot = np.zeros((chars.size, len(w_in)), w_in.dtype)
    one_hot[np.arange(chars.size), chars.ravel()] = 1
    return one_hot.T @ d_z.reshape(chars.size, -1), d_w_state


def _both_ways(p: dict, chars: np.ndarray) -> tuple[np.ndarray, list, list]:
    right, steps_right = _lstm(chars, p["right_in"], p["right_state"])
    left, steps_left = _lstm(chars[::-1], p["left_in"], p["left_state"])
    return np.concatenate([right, left[::-1]], axis=2), steps_right, steps_left


def label_scores(p: dict, chars: np.ndarray) -> np.ndarray:
    """Score of each label at each character, before the transitions count."""
    return _both_ways(p, chars)[0] @ p["label"] + p["label_bias"]


def marginals(p: dict, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability of each label at each character, expected count of each transition, log of the normaliser per window."""
    peak = scores.max(axis=2, keepdims=True)
    weight, move = np.exp(scores - peak), np.exp(p["move"])
    ahead, sizes = np.empty_like(weight), np.empty(scores.shape[:2], scores.dtype)
    now = weight[0] * np.exp(p["first"])
    for t in range(len(scores)):
        now = now if t == 0 else (now @ move) * weight[t]
        sizes[t] = now.sum(axis=1)
        ahead[t] = now = now / sizes[t][:, None]
    behind = np.ones_like(weight)
    moves = np.zeros_like(move)
    for t in range(len(scores) - 1, 0, -1):
        later = weight[t] * behind[t] / sizes[t][:, None]
        moves += ahead[t - 1].T @ later
        behind[t - 1] = later @ move.T
    return ahead * behind, moves * move, (np.log(sizes) + peak[..., 0]).sum(axis=0)


def loss_and_gradient(p: dict, chars: np.ndarray, gold: np.ndarray) -> tuple[float, dict]:
    """Mean negative log likelihood of the gold labels per window, and its gradient."""
    states, steps_right, steps_left = _both_ways(p, chars)
    scores = states @ p["label"] + p["label_bias"]
    likely, moves, normaliser = marginals(p, scores)
    n, (length, width) = chars.shape[1], gold.shape
    at = np.ogrid[:length, :width]
    true = scores[at[0], at[1], gold].sum() + p["first"][gold[0]].sum() + p["move"][gold[:-1], gold[1:]].sum()
    d_scores = likely.copy()
    d_scores[at[0], at[1], gold] -= 1
    np.subtract.at(moves, (gold[:-1], gold[1:]), 1)
    d_states = d_scores @ p["label"].T
    hidden = d_states.shape[2] // 2
    g = {"label": np.tensordot(states, d_scores, axes=([0, 1], [0, 1])), "label_bias": d_scores.sum(axis=(0, 1)),
         "move": moves, "first": d_scores[0].sum(axis=0)}
    g["right_in"], g["right_state"] = _lstm_gradient(chars, p["right_in"], p["right_state"], steps_right, d_states[..., :hidden])
    g["left_in"], g["left_state"] = _lstm_gradient(chars[::-1], p["left_in"], p["left_state"], steps_left, d_states[::-1, :, hidden:])
    return float(normaliser.sum() - true) / n, {k: v / n for k, v in g.items()}


def train(chars: np.ndarray, gold: np.ndarray, n_chars: int, n_labels: int, hidden: int = 16, epochs: int = 10,
          batch: int = 128, rate: float = 0.05, seed: int = 0) -> dict[str, np.ndarray]:
    """Fit a tagger to labelled windows with Adam; the same input gives the same tagger."""
    p = new_parameters(n_chars, n_labels, hidden, seed)
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    rng, step = np.random.default_rng(seed), 0
    total = epochs * -(-chars.shape[1] // batch)
    for _ in range(epochs):
        order = rng.permutation(chars.shape[1])
        for k in range(0, len(order), batch):
            _, g = loss_and_gradient(p, chars[:, order[k : k + batch]], gold[:, order[k : k + batch]])
            size = np.sqrt(sum(float((v**2).sum()) for v in g.values()))
            step += 1
            for name, d in g.items():
                d = d * min(1.0, 5.0 / (size + 1e-9))
                mean[name] = 0.9 * mean[name] + 0.1 * d
                square[name] = 0.99 * square[name] + 0.01 * d * d
                speed = rate * (1 - 0.9 * step / total) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                p[name] = (p[name] - speed * mean[name] / (np.sqrt(square[name]) + 1e-8)).astype(np.float32)
    return p


def best_labels(p: dict, scores: np.ndarray) -> np.ndarray:
    """The most likely label sequence of each window (Viterbi)."""
    now, came = scores[0] + p["first"], []
    for row in scores[1:]:
        paths = now[:, :, None] + p["move"]
        came.append(paths.argmax(axis=1))
        now = paths.max(axis=1) + row
    labels = [now.argmax(axis=1)]
    for back in reversed(came):
        labels.append(back[np.arange(len(back)), labels[-1]])
    return np.stack(labels[::-1])
