"""Model kernels: finite-difference gradient checks, known values, Adam."""

import numpy as np

from moodflow.operators import nn


def _numeric_grad(f, arr, eps=1e-6):
    g = np.zeros_like(arr)
    it = np.nditer(arr, flags=["multi_index"])
    for _ in it:
        i = it.multi_index
        old = arr[i]
        arr[i] = old + eps
        up = f()
        arr[i] = old - eps
        down = f()
        arr[i] = old
        g[i] = (up - down) / (2 * eps)
    return g


def test_mlp_gradients():
    rng = np.random.default_rng(1)
    shapes, fan = nn.mlp_shapes(6, (5, 3))
    params = nn.init_uniform(rng, shapes, fan)
    x = rng.normal(size=(7, 6))
    y = rng.integers(0, 2, size=7).astype(float)

    def loss():
        return nn.bce(nn.mlp_forward(params, x)[0], y).mean()

    p, cache = nn.mlp_forward(params, x)
    grads = nn.mlp_backward(params, cache, p, y)
    for name in params:
        np.testing.assert_allclose(grads[name], _numeric_grad(loss, params[name]), atol=1e-7)


def test_cnn_gradients_including_embedding():
    rng = np.random.default_rng(2)
    shapes, fan = nn.cnn_shapes(4, (1, 2, 3), 2)
    params = nn.init_uniform(rng, shapes, fan)
    emb = rng.normal(size=(6, 4))
    tokens = rng.integers(0, 6, size=(5, 7))
    y = rng.integers(0, 2, size=5).astype(float)

    def loss():
        return nn.bce(nn.cnn_forward(params, emb, tokens)[0], y).mean()

    p, cache = nn.cnn_forward(params, emb, tokens)
    grads = nn.cnn_backward(params, emb, tokens, cache, p, y, embedding_grad=True)
    for name in params:
        np.testing.assert_allclose(grads[name], _numeric_grad(loss, params[name]), atol=1e-6)
    np.testing.assert_allclose(grads["cnn.embedding"], _numeric_grad(loss, emb), atol=1e-6)


def test_conv_feature_example():
    # One width-2 filter [[1, 0], [0, 1]] with bias -1 over 'good day' (good [1, 2], day [3, 0]).
    params = {"cnn.conv2.weight": np.array([[[[1.0, 0.0], [0.0, 1.0]]]]),
              "cnn.conv2.bias": np.array([-1.0])}
    emb = np.array([[1.0, 2.0], [3.0, 0.0], [0.0, 0.0]])
    feats, _ = nn.conv_pool(params, emb, np.array([[0, 1, 2]]))
    assert feats.tolist() == [[2.0]]


def test_batch_metrics_example():
    p = np.array([0.9, 0.5, 0.6, 0.2, 0.8])
    y = np.array([1, 1, 0, 0, 1], dtype=float)
    loss, acc, prec, rec, f1 = nn.batch_metrics(p, y)
    assert round(loss, 6) == 0.432217
    assert (round(acc, 6), round(prec, 6), round(rec, 6), round(f1, 6)) == (0.6, 0.666667, 0.666667, 0.666667)


def test_adam_moves_against_gradient_and_decays():
    params = {"w": np.array([1.0, -1.0])}
    m = {"w": np.zeros(2)}
    v = {"w": np.zeros(2)}
    nn.adam_step(params, {"w": np.array([0.5, -0.5])}, m, v, 1, lr=0.1, l2=0.0)
    np.testing.assert_allclose(params["w"], [0.9, -0.9], atol=1e-6)
    params = {"w": np.array([1.0])}
    nn.adam_step(params, {"w": np.array([0.0])}, {"w": np.zeros(1)}, {"w": np.zeros(1)}, 1,
                 lr=0.1, l2=1.0)
    assert params["w"][0] < 1.0


def test_parameter_counts():
    shapes, _ = nn.mlp_shapes(200)
    assert sum(int(np.prod(s)) for s in shapes.values()) == 29_889
    shapes, _ = nn.cnn_shapes(200)
    assert sum(int(np.prod(s)) for s in shapes.values()) == 33_681
