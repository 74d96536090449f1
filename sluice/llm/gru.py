"""A gated recurrent language model in numpy with a class-factored output.

The model predicts words by rank in a vocabulary ordered by frequency. Each
block of ``BLOCK`` ranks is a class, and one more class stands for every word
beyond the vocabulary: P(word) = P(class | state) * P(word | class, state).
Texts are read side by side in lanes, one word of each lane per step, and the
state is carried from window to window until a text ends.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

BLOCK = 64
HIDDEN = 24
WINDOW = 32
RATE = 0.02
LANES = 256  # read side by side in training; more are faster but take fewer steps
ROWS = 4096
PIECE = 1 << 14  # so many weights, with their steps, stay in the cache
STEEP = 60.0  # exp of this times any number of words is a 32-bit number, as is its inverse

Weights = dict[str, np.ndarray]


def initial_weights(counts: np.ndarray, rest: float) -> Weights:
    """A model that starts as the unigram distribution.

    ``counts`` are the weights of the vocabulary by rank, a multiple of
    ``BLOCK`` long with zeros after the last word; ``rest`` is that of all others.
    """
    random = np.random.default_rng(3)
    classes = np.append(counts.reshape(-1, BLOCK).sum(axis=1), rest)
    shape = {
        "inputs": (len(counts) + 1, 3 * HIDDEN),
        "state": (HIDDEN, 3 * HIDDEN),
        "classes": (HIDDEN, len(classes)),
        "words": (HIDDEN, len(counts)),
    }
    weights = {k: random.normal(0, 0.1, s).astype(np.float32) for k, s in shape.items()}
    for name, width in ("inputs", HIDDEN), ("state", HIDDEN), ("words", BLOCK):
        parts = weights[name].reshape(len(weights[name]), -1, width)
        weights[name] = np.ascontiguousarray(parts.transpose(1, 0, 2))
    weights["class_bias"] = np.log(np.maximum(classes, 1e-30)).astype(np.float32)
    weights["word_bias"] = np.log(np.maximum(counts, 1e-30)).astype(np.float32)
    return weights


def lanes(texts: list[np.ndarray], least: int = 64, most: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Lay texts end to end in lanes of similar length.

    Returns word ranks and text numbers as arrays of steps by lanes; -1 fills up
    the ends.
    """
    longest = max(map(len, texts))
    width = int(np.clip(sum(map(len, texts)) // longest, least, most))
    ends = [(0, lane) for lane in range(width)]
    places = []
    for number in sorted(range(len(texts)), key=lambda k: -len(texts[k])):
        end, lane = heapq.heappop(ends)
        places.append((number, lane, end))
        heapq.heappush(ends, (end + len(texts[number]), lane))
    steps = max(ends)[0]
    words = np.full((width, steps), -1, np.int32)
    owner = np.full((width, steps), -1, np.int32)
    for number, lane, start in places:
        words[lane, start : start + len(texts[number])] = texts[number]
        owner[lane, start : start + len(texts[number])] = number
    return np.ascontiguousarray(words.T), np.ascontiguousarray(owner.T)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.negative(x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _windows(weights: Weights, words: np.ndarray, owner: np.ndarray) -> Iterator[tuple]:
    """Read all lanes; yields for each window its range, the states before each word and the gates.

    The arrays of states and gates are filled anew by the next window. Each gate has an array of
    its own, as numpy is slow on parts of short rows.
    """
    reads = np.where(words < 0, weights["inputs"].shape[1] - 1, words)
    begins = np.ones_like(owner, bool)
    begins[1:] = owner[1:] != owner[:-1]
    state = np.zeros((words.shape[1], HIDDEN), np.float32)
    states = np.empty((min(WINDOW, len(words)), *state.shape), np.float32)
    gates = np.empty((4, *states.shape), np.float32)
    for start in range(0, len(words), WINDOW):
        end = min(start + WINDOW, len(words))
        for t in range(start, end):
            before, (keep, reset, new, carried) = states[t - start], gates[:, t - start]
            before[:] = state
            before[begins[t]] = 0
            seen = weights["inputs"].take(reads[t], axis=1)
            moved = before @ weights["state"]
            carried[:] = moved[2]
            moved[:2] += seen[:2]
            keep[:], reset[:] = _sigmoid(moved[:2])
            np.multiply(reset, carried, out=new)
            new += seen[2]
            np.tanh(new, out=new)
            np.subtract(before, new, out=state)
            state *= keep
            state += new
        yield start, end, states[: end - start], gates[:, : end - start]


def _softmax(logits: np.ndarray, steep: bool, finish: bool) -> np.ndarray:
    """The logarithms of the softmax denominators; with ``finish`` logits become probabilities in place.

    ``steep`` logits could leave the range of exp and are lowered by the greatest of their
    row, which takes longer than everything else.
    """
    top = 0
    if steep:
        top = logits.max(axis=1)
        logits -= top[:, None]
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], logits.dtype)  # several times as fast as a sum along short rows
    if finish:
        logits *= np.reciprocal(total)[:, None]
    return top + np.log(total)


def _predict(weights: Weights, states: np.ndarray, words: np.ndarray, grads: Weights | None = None):
    """Log-probabilities of ``words`` after ``states``; with ``grads`` also adds their gradients.

    For a word beyond the vocabulary it is the probability of its class.
    """
    order = np.argsort((words // BLOCK).astype(np.uint16), kind="stable")  # short numbers sort faster
    words = words[order]
    classes = words // BLOCK
    # a last column of ones, for the biases
    states = np.concatenate([states, np.ones((len(states), 1), states.dtype)], axis=1)[order]
    # with the greatest bias at 0, logits are at most as large as states can make them
    steep = max(np.abs(weights[k]).sum(axis=-2).max() for k in ("classes", "words")) > STEEP
    to_classes = _with_bias(weights["classes"], weights["class_bias"])
    to_words = _with_bias(weights["words"], weights["word_bias"].reshape(-1, BLOCK))
    shares = states @ to_classes
    at = np.arange(len(words))
    found = shares[at, classes]
    found -= _softmax(shares, steep, grads is not None)
    back = None
    if grads is not None:
        shares[at, classes] -= 1
        change = states.T @ shares
        grads["classes"] += change[:-1]
        grads["class_bias"] += change[-1]
        back = shares @ weights["classes"].T
    bounds = np.searchsorted(classes, np.arange(len(weights["class_bias"]))).tolist()
    inside = [(k, low, high) for k, (low, high) in enumerate(zip(bounds, bounds[1:])) if low < high]
    # the blocks of some classes at a time, so that their logits stay in the cache
    while inside:
        first = inside[0][1]
        count = max(1, sum(high - first <= ROWS for _, _, high in inside))
        some, inside = inside[:count], inside[count:]
        last = some[-1][2]
        shares = np.empty((last - first, BLOCK), states.dtype)
        for k, low, high in some:
            np.matmul(states[low:high], to_words[k], out=shares[low - first : high - first])
        at, own = np.arange(last - first), words[first:last] % BLOCK
        found[first:last] += shares[at, own]
        found[first:last] -= _softmax(shares, steep, grads is not None)
        if grads is not None:
            shares[at, own] -= 1
            for k, low, high in some:
                part = shares[low - first : high - first]
                change = states[low:high].T @ part
                grads["words"][k] += change[:-1]
                grads["word_bias"][k * BLOCK : (k + 1) * BLOCK] += change[-1]
                back[low:high] += part @ weights["words"][k].T
    result = np.empty(len(words))
    result[order] = found
    if back is not None:
        back[order] = back.copy()
    return result, back


def _with_bias(matrix: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """``matrix`` with ``bias`` less its greatest entry as a last row."""
    bias = bias - bias.max(axis=-1, keepdims=True)
    return np.concatenate([matrix, bias[..., None, :]], axis=-2)


def log_likelihood(weights: Weights, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log-probability of every text, read from its first to its last word."""
    if not texts:
        return np.zeros(0)
    words, owner = lanes(texts)
    scores = np.zeros(len(texts))
    for start, end, before, _ in _windows(weights, words, owner):
        used = owner[start:end] >= 0
        found, _ = _predict(weights, before[used], words[start:end][used])
        scores += np.bincount(owner[start:end][used], found, len(texts))
    return scores


def packed(weights: Weights) -> np.ndarray:
    """All weights in one row."""
    return np.concatenate([v.ravel() for v in weights.values()])


def unpacked(row: np.ndarray, like: Weights) -> Weights:
    """The parts of ``row`` in the shapes of ``like``."""
    ends = np.cumsum([v.size for v in like.values()])
    return {k: row[end - v.size : end].reshape(v.shape) for end, (k, v) in zip(ends, like.items())}


def train(weights: Weights, texts: list[np.ndarray]) -> Weights:
    """One pass over ``texts`` by truncated backpropagation through each window, with Adam steps."""
    values = packed(weights)
    weights = unpacked(values, weights)
    if not texts:
        return weights
    words, owner = lanes(texts, least=32, most=LANES)
    grad, first, second = (np.zeros_like(values) for _ in range(3))
    grads = unpacked(grad, weights)
    for step, (start, end, before, gates) in enumerate(_windows(weights, words, owner), 1):
        grad[:] = 0
        used = owner[start:end] >= 0
        _, back = _predict(weights, before[used], words[start:end][used], grads)
        errors = np.zeros_like(before)
        errors[used] = back
        _through_time(weights, grads, errors, before, gates, words[start:end], owner[start:end])
        for k in range(0, len(values), PIECE):
            _adam(*(x[k : k + PIECE] for x in (values, grad, first, second)), 0.1 / max(1, used.sum()), step)
    return weights


def _adam(values, grad, first, second, share: float, step: int) -> None:
    """One Adam step on a piece of the weights; ``grad`` is used up."""
    grad *= share
    first *= 0.9
    first += grad
    grad *= grad
    second *= 0.99
    second += grad  # a hundredth of the squared gradient
    np.multiply(second, 1 / (1 - 0.99**step), out=grad)
    np.sqrt(grad, out=grad)
    grad += 1e-6
    np.divide(first, grad, out=grad)
    grad *= RATE / (1 - 0.9**step)
    values -= grad


def _through_time(weights, grads, errors, before, gates, words, owner) -> None:
    """Carry the errors of a window's states back to its first word."""
    rest = weights["inputs"].shape[1] - 1
    keep, reset, new, carried = gates
    to_new = (1 - keep) * (1 - new * new)
    to_keep = (before - new) * keep * (1 - keep)
    to_reset = to_new * carried * reset * (1 - reset)
    to_carried = to_new * reset
    # errors by what they reach: both gates and the candidate state, then its carried part
    error = np.zeros_like(before[0])
    moved = np.empty((3, *before.shape), np.float32)
    inner = np.empty_like(before)
    back = np.ascontiguousarray(weights["state"].transpose(0, 2, 1))
    for t in range(len(words) - 1, -1, -1):
        np.multiply(error, to_keep[t], out=moved[0, t])
        np.multiply(error, to_reset[t], out=moved[1, t])
        np.multiply(error, to_carried[t], out=moved[2, t])
        np.multiply(error, to_new[t], out=inner[t])
        error *= keep[t]
        for part in moved[:, t] @ back:
            error += part
        error += errors[t]
        if t:
            error[owner[t] != owner[t - 1]] = 0
    moved = moved.reshape(3, -1, HIDDEN)
    grads["state"] += before.reshape(-1, HIDDEN).T @ moved
    moved[2] = inner.reshape(-1, HIDDEN)
    seen = np.where(words < 0, rest, words).ravel()
    order = np.argsort(seen.astype(np.min_scalar_type(rest)), kind="stable")
    starts = np.flatnonzero(np.diff(seen[order], prepend=-1))
    grads["inputs"][:, seen[order[starts]]] += np.add.reduceat(moved.take(order, axis=1), starts, axis=1)
