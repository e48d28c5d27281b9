"""NumPy kernels of the two classifiers, run inside Arrow batches on executors.

* Perceptron: ``hidden{i}`` layers (dropout -> linear -> activation), then a
  linear output and a sigmoid, no dropout before the output.
* Convolutional model: embedding lookup, one convolution per width over
  windows of whole embedding rows (unpadded, stride 1), ReLU, max over
  positions, concatenation in width order, dropout, linear output, sigmoid.

Loss is mean binary cross-entropy with each logarithm bounded below by -100.
Training uses Adam with the L2 decay added to the gradient of every parameter.
Parameters live in plain dicts keyed by the weight-table tensor names.
"""

from __future__ import annotations

import numpy as np

CNN_WIDTHS = (1, 2, 3, 5, 10)
CNN_FILTERS = 8
MLP_LAYERS = (128, 32)
LOG_FLOOR = -100.0


def sigmoid(z: np.ndarray) -> np.ndarray:
    out = np.empty_like(z, dtype=np.float64)
    pos = z >= 0
    out[pos] = 1.0 / (1.0 + np.exp(-z[pos]))
    ez = np.exp(z[~pos])
    out[~pos] = ez / (1.0 + ez)
    return out


def bce(p: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Per-row binary cross-entropy with logs bounded below by -100."""
    with np.errstate(divide="ignore"):
        lp = np.maximum(np.log(p), LOG_FLOOR)
        lq = np.maximum(np.log1p(-p), LOG_FLOOR)
    return -(y * lp + (1 - y) * lq)


def batch_metrics(p: np.ndarray, y: np.ndarray) -> tuple[float, float, float, float, float]:
    """(loss, accuracy, precision, recall, f1) of one batch; zero-denominator ratios are 0."""
    pred = (p > 0.5).astype(np.int64)
    yi = y.astype(np.int64)
    tp = int(((pred == 1) & (yi == 1)).sum())
    fp = int(((pred == 1) & (yi == 0)).sum())
    fn = int(((pred == 0) & (yi == 1)).sum())
    n = len(y)
    acc = float((pred == yi).sum()) / n if n else 0.0
    prec = tp / (tp + fp) if tp + fp else 0.0
    rec = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
    return float(bce(p, y).mean()) if n else 0.0, acc, prec, rec, f1


def init_uniform(rng: np.random.Generator, shapes: dict[str, tuple], fan_in: dict[str, int]
                 ) -> dict[str, np.ndarray]:
    return {name: rng.uniform(-1, 1, size=shape) / np.sqrt(fan_in[name])
            for name, shape in shapes.items()}


# ---------------------------------------------------------------------------
# Perceptron


def mlp_shapes(input_size: int = 200, layers=MLP_LAYERS) -> tuple[dict, dict]:
    shapes, fan = {}, {}
    prev = input_size
    for i, width in enumerate(layers):
        shapes[f"mlp.hidden{i}.weight"] = (width, prev)
        shapes[f"mlp.hidden{i}.bias"] = (width,)
        fan[f"mlp.hidden{i}.weight"] = fan[f"mlp.hidden{i}.bias"] = prev
        prev = width
    shapes["mlp.out.weight"] = (1, prev)
    shapes["mlp.out.bias"] = (1,)
    fan["mlp.out.weight"] = fan["mlp.out.bias"] = prev
    return shapes, fan


def _n_hidden(params: dict) -> int:
    return sum(1 for k in params if k.startswith("mlp.hidden") and k.endswith(".weight"))


def mlp_forward(params: dict, x: np.ndarray, dropout: float = 0.0,
                rng: np.random.Generator | None = None, activation: str = "tanh"):
    """Probabilities and the cache for the backward pass; ``activation`` is 'tanh' or 'relu'."""
    h = x
    cache = []
    for i in range(_n_hidden(params)):
        mask = None
        if dropout > 0 and rng is not None:
            mask = (rng.random(h.shape) >= dropout) / (1.0 - dropout)
            h_in = h * mask
        else:
            h_in = h
        z = h_in @ params[f"mlp.hidden{i}.weight"].T + params[f"mlp.hidden{i}.bias"]
        a = np.tanh(z) if activation == "tanh" else np.maximum(z, 0.0)
        cache.append((h_in, mask, a))
        h = a
    z = h @ params["mlp.out.weight"].T + params["mlp.out.bias"]
    p = sigmoid(z[:, 0])
    return p, (cache, h)


def mlp_backward(params: dict, cache, p: np.ndarray, y: np.ndarray, activation: str = "tanh") -> dict:
    layers, h_last = cache
    n = len(y)
    dz = ((p - y) / n)[:, None]
    grads = {"mlp.out.weight": dz.T @ h_last, "mlp.out.bias": dz.sum(0)}
    dh = dz @ params["mlp.out.weight"]
    for i in reversed(range(len(layers))):
        h_in, mask, a = layers[i]
        da = dh * (1.0 - a * a if activation == "tanh" else a > 0)
        grads[f"mlp.hidden{i}.weight"] = da.T @ h_in
        grads[f"mlp.hidden{i}.bias"] = da.sum(0)
        dh = da @ params[f"mlp.hidden{i}.weight"]
        if mask is not None:
            dh = dh * mask
    return grads


# ---------------------------------------------------------------------------
# Convolutional model


def cnn_shapes(dim: int = 200, widths=CNN_WIDTHS, filters: int = CNN_FILTERS
               ) -> tuple[dict, dict]:
    shapes, fan = {}, {}
    for k in widths:
        shapes[f"cnn.conv{k}.weight"] = (filters, 1, k, dim)
        shapes[f"cnn.conv{k}.bias"] = (filters,)
        fan[f"cnn.conv{k}.weight"] = fan[f"cnn.conv{k}.bias"] = k * dim
    shapes["cnn.out.weight"] = (1, len(widths) * filters)
    shapes["cnn.out.bias"] = (1,)
    fan["cnn.out.weight"] = fan["cnn.out.bias"] = len(widths) * filters
    return shapes, fan


def cnn_widths(params: dict) -> list[int]:
    ks = [int(name[len("cnn.conv"):].split(".")[0]) for name in params
          if name.startswith("cnn.conv") and name.endswith(".weight")]
    return sorted(ks, key=lambda k: list(CNN_WIDTHS).index(k) if k in CNN_WIDTHS else k)


def _stacked(params: dict, widths: list[int]) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """All filter slices as one (D, sum(k) * F) matrix and each width's first column."""
    cols, starts, at = [], [], 0
    for k in widths:
        w = params[f"cnn.conv{k}.weight"][:, 0]  # (F, k, D)
        starts.append((k, at))
        for j in range(k):
            cols.append(w[:, j, :].T)
            at += w.shape[0]
    return np.concatenate(cols, axis=1), starts


def pool_projections(params: dict, q: np.ndarray, starts: list[tuple[int, int]]):
    """Window sums, ReLU and max over positions from projections q of shape (C, n, L)."""
    _, n, length = q.shape
    feats, argmax = [], []
    for k, at in starts:
        b = params[f"cnn.conv{k}.bias"]
        nf = len(b)
        span = length - k + 1
        if span < 1:
            raise ValueError(f"sequence length {length} is shorter than width {k}")
        z = q[at:at + nf, :, 0:span].copy()
        for j in range(1, k):
            z += q[at + j * nf:at + (j + 1) * nf, :, j:j + span]
        z += b[:, None, None]
        pos = z.argmax(axis=2)  # (F, n)
        best = np.take_along_axis(z, pos[:, :, None], axis=2)[:, :, 0]
        feats.append(np.maximum(best, 0.0).T)
        argmax.append((k, at, pos.T, best.T))
    return feats, argmax


def stacked_filters(params: dict) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """(D, C) stacked filter slices of all widths and each width's first channel."""
    return _stacked(params, cnn_widths(params))


def conv_pool(params: dict, emb: np.ndarray, tokens: np.ndarray):
    """Max-pooled ReLU convolution features (n, widths*filters) and the backward cache.

    Only the batch's distinct tokens are projected through the stacked filter
    slices; window sums are read from a (channels, rows, positions) array so
    the inner loops run along positions.
    """
    widths = cnn_widths(params)
    stacked, starts = _stacked(params, widths)
    uniq, inv = np.unique(tokens, return_inverse=True)
    inv = inv.reshape(tokens.shape)
    proj = np.ascontiguousarray((emb[uniq] @ stacked).T)  # (C, u)
    q = proj[:, inv]  # (C, n, L)
    feats, argmax = pool_projections(params, q, starts)
    return np.concatenate(feats, axis=1), (argmax, uniq, inv, stacked, starts)


def cnn_forward(params: dict, emb: np.ndarray, tokens: np.ndarray, dropout: float = 0.0,
                rng: np.random.Generator | None = None):
    feats, conv_cache = conv_pool(params, emb, tokens)
    mask = None
    if dropout > 0 and rng is not None:
        mask = (rng.random(feats.shape) >= dropout) / (1.0 - dropout)
        used = feats * mask
    else:
        used = feats
    z = used @ params["cnn.out.weight"].T + params["cnn.out.bias"]
    return sigmoid(z[:, 0]), (conv_cache, feats, used, mask)


def cnn_backward(params: dict, emb: np.ndarray, tokens: np.ndarray, cache, p: np.ndarray,
                 y: np.ndarray, embedding_grad: bool = False) -> dict:
    """Gradients of the mean loss; the winning window of each (row, filter) gets it all.

    Window gradients are scattered onto (distinct token, channel) pairs once;
    the filter gradients are then one product with those tokens' embeddings,
    and the embedding gradient one product with the stacked filters.
    """
    (argmax, uniq, inv, stacked, starts), feats, used, mask = cache
    n = len(y)
    dz = ((p - y) / n)[:, None]
    grads = {"cnn.out.weight": dz.T @ used, "cnn.out.bias": dz.sum(0)}
    dfeat = dz @ params["cnn.out.weight"]
    if mask is not None:
        dfeat = dfeat * mask
    rows = np.arange(n)[:, None]
    n_chan = stacked.shape[1]
    lin, vals = [], []
    col = 0
    for k, at, pos, best in argmax:
        nf = pos.shape[1]
        g = dfeat[:, col:col + nf] * (best > 0)
        col += nf
        grads[f"cnn.conv{k}.bias"] = g.sum(0)
        for j in range(k):
            local = inv[rows, pos + j]  # (n, F): distinct-token index at the window's j-th place
            chan = at + j * nf + np.arange(nf)
            lin.append((local * n_chan + chan[None, :]).ravel())
            vals.append(g.ravel())
    acc = np.bincount(np.concatenate(lin), weights=np.concatenate(vals),
                      minlength=len(uniq) * n_chan).reshape(len(uniq), n_chan)
    d_stacked = emb[uniq].T @ acc  # (D, C)
    for k in cnn_widths(params):
        w = params[f"cnn.conv{k}.weight"]
        nf = w.shape[0]
        at = dict(starts)[k]
        dw = np.empty_like(w)
        for j in range(k):
            dw[:, 0, j, :] = d_stacked[:, at + j * nf:at + (j + 1) * nf].T
        grads[f"cnn.conv{k}.weight"] = dw
    if embedding_grad:
        d_emb = np.zeros_like(emb)
        d_emb[uniq] = acc @ stacked.T
        grads["cnn.embedding"] = d_emb
    return grads


def predict_in_chunks(forward, x: np.ndarray, rows: int = 512) -> np.ndarray:
    """Apply ``forward`` (x -> probabilities) to row chunks to bound memory."""
    if len(x) == 0:
        return np.zeros(0)
    return np.concatenate([forward(x[i:i + rows]) for i in range(0, len(x), rows)])


# ---------------------------------------------------------------------------
# Adam


def adam_step(params: dict, grads: dict, m: dict, v: dict, t: int, lr: float, l2: float,
              beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-8) -> None:
    """One in-place Adam update with L2 decay added to the gradient."""
    bc1 = 1.0 - beta1 ** t
    bc2 = 1.0 - beta2 ** t
    for name, g in grads.items():
        theta = params[name]
        g = g + l2 * theta
        m[name] = beta1 * m[name] + (1.0 - beta1) * g
        v[name] = beta2 * v[name] + (1.0 - beta2) * g * g
        denom = np.sqrt(v[name]) / np.sqrt(bc2) + eps
        params[name] = theta - (lr / bc1) * m[name] / denom
