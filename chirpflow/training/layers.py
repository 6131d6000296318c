"""NumPy layers with hand-written gradients, run inside Spark tasks.

These are the arithmetic of the five sentiment classifiers: embedding,
width-k convolution, max pooling, dense layers, dropout and bidirectional
GRU / LSTM layers.  Each layer keeps what its backward pass needs from the
last forward pass.  Parameters live in a flat ``dict[str, ndarray]`` so a
model can be stored as weight rows and averaged across tasks.
"""

from __future__ import annotations

import numpy as np

Params = dict[str, np.ndarray]

#: Gradients below this change no weight: Adam divides them by 1e-7 at least.
TINY = 1e-20


def glorot(rng: np.random.Generator, fan_in: int, fan_out: int, shape=None) -> np.ndarray:
    """Glorot-uniform initial weights (Glorot and Bengio, 2010)."""
    limit = np.sqrt(6.0 / (fan_in + fan_out))
    shape = shape or (fan_in, fan_out)
    return rng.uniform(-limit, limit, size=shape).astype(np.float32)


def orthogonal(rng: np.random.Generator, n: int, m: int) -> np.ndarray:
    a = rng.normal(size=(max(n, m), min(n, m)))
    q, r = np.linalg.qr(a)
    q = q * np.sign(np.diag(r))
    q = q if n >= m else q.T
    return q[:n, :m].astype(np.float32)


def sigmoid(x):
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def sigmoid_inplace(x: np.ndarray) -> None:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1.0
    x *= 0.5


class Layer:
    def init(self, rng: np.random.Generator, params: Params, in_shape: tuple) -> tuple:
        return in_shape

    def forward(self, params: Params, x, train: bool, rng):
        raise NotImplementedError

    def backward(self, params: Params, grads: Params, dy):
        raise NotImplementedError


class Sequences:
    """Rows of a batch's sequences, with one row for the tails that they share.

    Short texts end in padding, and all positions inside it hold the same
    values in every layer without dropout.  Only the first ``own[i]`` positions
    of sequence ``i`` (at least one) have rows of their own; the others stand for
    the last row.  Sequences without such a tail have all rows of their own.
    """

    def __init__(self, rows: np.ndarray, own: np.ndarray, length: int) -> None:
        self.rows, self.own, self.length = rows, own, length

    @classmethod
    def of(cls, x: np.ndarray) -> Sequences:
        """The sequences of an array ``(sequence, position, value)``, each with all its rows."""
        b, length, dim = x.shape
        rows = np.concatenate([x.reshape(b * length, dim), np.zeros((1, dim), x.dtype)])
        return cls(rows, np.full(b, length), length)

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.own) - self.own

    def places(self, own: np.ndarray, stride: int, offset: int) -> np.ndarray:
        """Rows at position ``stride * i + offset`` for the first ``own`` numbers i, and for a tail."""
        number = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        position = stride * number + offset
        found = np.where(position < np.repeat(self.own, own), np.repeat(self.starts, own) + position, len(self.rows) - 1)
        return np.append(found, len(self.rows) - 1)

    def index(self) -> np.ndarray:
        """The row of every sequence and position."""
        position = np.arange(self.length)
        return np.where(position < self.own[:, None], self.starts[:, None] + position, len(self.rows) - 1)


def add_rows(total: np.ndarray, places: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to the rows at ``places``, of which only the last row may repeat."""
    last = places == len(total) - 1
    total[places[~last]] += values[~last]
    total[-1] += values[last].sum(axis=0)


class Embedding(Layer):
    """Id sequences to vector sequences; the table is trainable."""

    name = "embedding"

    def forward(self, params, ids, train, rng):
        table = params[self.name]
        ids = np.where((ids >= 0) & (ids < table.shape[0]), ids, table.shape[0])
        # The tail is a run of the id that most sequences end in.
        ends, counts = np.unique(ids[:, -1], return_counts=True)
        tail = ends[counts.argmax()]
        other = ids[:, ::-1] != tail
        own = np.where(other.any(axis=1), ids.shape[1] - other.argmax(axis=1), 1)
        self.ids = np.append(ids[np.arange(ids.shape[1]) < own[:, None]], tail)
        self.has_tail = bool((own < ids.shape[1]).any())
        found = np.zeros((len(self.ids), table.shape[1]), np.result_type(*params.values()))
        known = self.ids < table.shape[0]
        found[known] = table[self.ids[known]]
        return Sequences(found, own, ids.shape[1])

    def backward(self, params, grads, dy):
        table = params[self.name]
        used = len(self.ids) if self.has_tail else len(self.ids) - 1
        keep = np.flatnonzero(self.ids[:used] < table.shape[0])
        keep = keep[np.argsort(self.ids[keep], kind="stable")]
        rows, first = np.unique(self.ids[keep], return_index=True)
        acc = np.zeros((0, table.shape[1]))
        if len(rows):
            acc = np.add.reduceat(dy[keep].astype(np.float64), first, axis=0)
        grads[self.name] = (rows, acc.astype(np.float32))
        return None


class Conv1D(Layer):
    """Valid (unpadded), stride-1 convolution over positions, with ReLU.

    Kernel rows are ``window offset * input width + input component``.
    """

    def __init__(self, name: str, filters: int, width: int):
        self.name, self.filters, self.width = name, filters, width

    def init(self, rng, params, in_shape):
        length, dim = in_shape
        fan_in = self.width * dim
        params[f"{self.name}_kernel"] = glorot(rng, fan_in, self.filters, (fan_in, self.filters))
        params[f"{self.name}_bias"] = np.zeros((1, self.filters), np.float32)
        return (length - self.width + 1, self.filters)

    def forward(self, params, x, train, rng):
        length = x.length - self.width + 1
        own = np.minimum(x.own, length)
        self.shape = x.rows.shape
        self.places = [x.places(own, 1, o) for o in range(self.width)]
        self.win = np.concatenate([x.rows[at] for at in self.places], axis=1)
        z = self.win @ params[f"{self.name}_kernel"]
        z += params[f"{self.name}_bias"][0]
        self.active = z > 0
        # np.maximum keeps NaN, so a non-finite input shows in the output.
        return Sequences(np.maximum(z, 0.0, out=z), own, length)

    def backward(self, params, grads, dy):
        dz = dy * self.active
        grads[f"{self.name}_kernel"] = (self.win.T @ dz).astype(np.float32)
        grads[f"{self.name}_bias"] = dz.sum(axis=0, keepdims=True).astype(np.float32)
        dwin = dz @ params[f"{self.name}_kernel"].T
        dx = np.zeros(self.shape, dtype=dy.dtype)
        dim = self.shape[1]
        for o, at in enumerate(self.places):
            add_rows(dx, at, dwin[:, o * dim : (o + 1) * dim])
        return dx


class GlobalMaxPool(Layer):
    """Maximum of each channel over all positions."""

    def init(self, rng, params, in_shape):
        return (in_shape[1],)

    def forward(self, params, x, train, rng):
        self.x = x
        best = np.maximum.reduceat(x.rows[:-1], x.starts, axis=0)
        self.best = np.where((x.own < x.length)[:, None], np.maximum(best, x.rows[-1]), best)
        return self.best

    def backward(self, params, grads, dy):
        x, last = self.x, len(self.x.rows) - 1
        # The gradient goes to the first position that holds the maximum.
        equal = x.rows[:-1] == np.repeat(self.best, x.own, axis=0)
        place = np.where(equal, np.arange(last, dtype=np.int32)[:, None], np.int32(last))
        first = np.minimum.reduceat(place, x.starts, axis=0)
        dx = np.zeros(x.rows.shape, dtype=dy.dtype)
        dx[first, np.arange(dy.shape[1])] = dy
        dx[-1] = np.where(first == last, dy, 0).sum(axis=0)
        return dx


class PairMaxPool(Layer):
    """Maximum over non-overlapping pairs of positions; an odd last one drops."""

    def init(self, rng, params, in_shape):
        return (in_shape[0] // 2, in_shape[1])

    def forward(self, params, x, train, rng):
        own = np.minimum(-(-x.own // 2), x.length // 2)
        self.shape = x.rows.shape
        self.places = [x.places(own, 2, o) for o in range(2)]
        left, right = (x.rows[at] for at in self.places)
        self.first = left >= right
        return Sequences(np.maximum(left, right), own, x.length // 2)

    def backward(self, params, grads, dy):
        dx = np.zeros(self.shape, dtype=dy.dtype)
        add_rows(dx, self.places[0], np.where(self.first, dy, 0))
        add_rows(dx, self.places[1], np.where(self.first, 0, dy))
        return dx


class Flatten(Layer):
    def init(self, rng, params, in_shape):
        return (int(np.prod(in_shape)),)

    def forward(self, params, x, train, rng):
        self.shape, self.index = x.rows.shape, x.index()
        return x.rows[self.index].reshape(len(self.index), -1)

    def backward(self, params, grads, dy):
        dx = np.zeros(self.shape, dtype=dy.dtype)
        add_rows(dx, self.index.ravel(), dy.reshape(-1, self.shape[1]))
        return dx


class Dense(Layer):
    """Affine layer with activation ``relu``, ``tanh``, ``sigmoid`` or none."""

    def __init__(self, name: str, units: int, activation: str | None):
        self.name, self.units, self.activation = name, units, activation

    def init(self, rng, params, in_shape):
        params[f"{self.name}_kernel"] = glorot(rng, in_shape[0], self.units)
        params[f"{self.name}_bias"] = np.zeros((1, self.units), np.float32)
        return (self.units,)

    def forward(self, params, x, train, rng):
        self.x = x
        z = x @ params[f"{self.name}_kernel"] + params[f"{self.name}_bias"][0]
        if self.activation == "relu":
            self.y = np.maximum(z, 0)
        elif self.activation == "tanh":
            self.y = np.tanh(z)
        elif self.activation == "sigmoid":
            self.y = sigmoid(z)
        else:
            self.y = z
        return self.y

    def backward(self, params, grads, dy):
        if self.activation == "relu":
            dz = dy * (self.y > 0)
        elif self.activation == "tanh":
            dz = dy * (1 - self.y**2)
        elif self.activation == "sigmoid":
            dz = dy * self.y * (1 - self.y)
        else:
            dz = dy
        grads[f"{self.name}_kernel"] = (self.x.T @ dz).astype(np.float32)
        grads[f"{self.name}_bias"] = dz.sum(axis=0, keepdims=True).astype(np.float32)
        return dz @ params[f"{self.name}_kernel"].T


class Dropout(Layer):
    """Inverted dropout (Srivastava et al., 2014); off outside training."""

    def __init__(self, rate: float):
        self.rate = rate

    def forward(self, params, x, train, rng):
        if not train or self.rate <= 0:
            self.mask = None
            return x
        self.mask = ((rng.random(x.shape) >= self.rate) / (1.0 - self.rate)).astype(x.dtype)
        return x * self.mask

    def backward(self, params, grads, dy):
        return dy if self.mask is None else dy * self.mask


class Recurrent(Layer):
    """One direction of a GRU (Cho et al., 2014) or LSTM (Hochreiter and
    Schmidhuber, 1997) layer with input and recurrent dropout.

    Arrays are ``(position, sequence, value)``, so that each step reads and
    writes one block of memory.
    """

    def __init__(self, name, cell, units, reverse, sequences, dropout, recurrent_dropout):
        self.name, self.cell, self.units = name, cell, units
        self.reverse, self.sequences = reverse, sequences
        self.dropout, self.recurrent_dropout = dropout, recurrent_dropout
        self.gates = 3 if cell == "gru" else 4

    def init(self, rng, params, in_shape):
        length, dim = in_shape
        g, u = self.gates, self.units
        params[f"{self.name}_kernel"] = glorot(rng, dim, g * u, (dim, g * u))
        params[f"{self.name}_recurrent"] = np.hstack([orthogonal(rng, u, u) for _ in range(g)])
        bias = np.zeros((1, g * u), np.float32)
        if self.cell == "lstm":
            bias[0, u : 2 * u] = 1.0  # forget gate starts open
        params[f"{self.name}_bias"] = bias
        return (length, u) if self.sequences else (u,)

    def _mask(self, rng, shape, rate, train, dtype):
        if not train or rate <= 0:
            return None
        return ((rng.random(shape) >= rate) / (1.0 - rate)).astype(dtype)

    def _steps(self, length):
        return range(length - 1, -1, -1) if self.reverse else range(length)

    def forward(self, params, x, train, rng):
        length, b, dim = x.shape
        u = self.units
        R = params[f"{self.name}_recurrent"]
        self.in_mask = self._mask(rng, (b, dim), self.dropout, train, x.dtype)
        self.rec_mask = self._mask(rng, (b, u), self.recurrent_dropout, train, x.dtype)
        self.x = x if self.in_mask is None else x * self.in_mask
        # Sums that enter the gates, replaced by the gates' values step by step.
        a = (self.x.reshape(length * b, dim) @ params[f"{self.name}_kernel"]).reshape(length, b, -1)
        a += params[f"{self.name}_bias"][0]
        h = np.zeros((b, u), x.dtype)
        c = np.zeros((b, u), x.dtype)
        outs = np.empty((length, b, u), x.dtype)
        before = np.empty_like(outs) if train else None
        cells = np.empty_like(outs) if train and self.cell == "lstm" else None
        for t in self._steps(length):
            hm = h if self.rec_mask is None else h * self.rec_mask
            now = a[t]
            if train:
                before[t] = hm
            if self.cell == "gru":
                zr, n = now[:, : 2 * u], now[:, 2 * u :]
                zr += hm @ R[:, : 2 * u]
                sigmoid_inplace(zr)
                n += (zr[:, u:] * hm) @ R[:, 2 * u :]
                np.tanh(n, out=n)
                h = np.subtract(h, n, out=outs[t])
                h *= zr[:, :u]
                h += n
            else:
                now += hm @ R
                i, f, g, o = (now[:, k * u : (k + 1) * u] for k in range(4))
                sigmoid_inplace(now[:, : 2 * u])
                np.tanh(g, out=g)
                sigmoid_inplace(o)
                c = f * c + i * g
                if train:
                    cells[t] = c
                h = np.multiply(o, np.tanh(c), out=outs[t])
        self.a, self.outs, self.before, self.cells = a, outs, before, cells
        return outs if self.sequences else h

    def backward(self, params, grads, dy):
        u, a = self.units, self.a
        W = params[f"{self.name}_kernel"]
        R = params[f"{self.name}_recurrent"]
        length, b, dim = self.x.shape
        da = np.empty_like(a)
        dh = np.zeros((b, u), a.dtype) if self.sequences else dy.astype(a.dtype)
        dc = np.zeros((b, u), a.dtype)
        steps = list(self._steps(length))
        for t, earlier in zip(reversed(steps), [*reversed(steps[:-1]), None]):
            if self.sequences:
                dh = dh + dy[t]
            hm, now = self.before[t], da[t]
            if self.cell == "gru":
                z, r, n = (a[t][:, k * u : (k + 1) * u] for k in range(3))
                h_prev = 0 if earlier is None else self.outs[earlier]
                np.multiply(dh * (1 - z), 1 - n * n, out=now[:, 2 * u :])
                np.multiply(dh * (h_prev - n), z * (1 - z), out=now[:, :u])
                drh = now[:, 2 * u :] @ R[:, 2 * u :].T
                drh *= r
                np.multiply(drh * hm, 1 - r, out=now[:, u : 2 * u])
                dhm = now[:, : 2 * u] @ R[:, : 2 * u].T
                dhm += drh
                dh = dh * z
            else:
                i, f, g, o = (a[t][:, k * u : (k + 1) * u] for k in range(4))
                tc = np.tanh(self.cells[t])
                c_prev = 0 if earlier is None else self.cells[earlier]
                dct = dc + dh * o * (1 - tc * tc)
                np.multiply(dct * g, i * (1 - i), out=now[:, :u])
                np.multiply(dct * c_prev, f * (1 - f), out=now[:, u : 2 * u])
                np.multiply(dct * i, 1 - g * g, out=now[:, 2 * u : 3 * u])
                np.multiply(dh * tc, o * (1 - o), out=now[:, 3 * u :])
                dc = dct * f
                dhm = now @ R.T
                dh = 0
            if self.rec_mask is not None:
                dhm *= self.rec_mask
            dh = dh + dhm
            # Gradients fade over many steps, and denormal numbers are slow.
            dh[np.abs(dh) < TINY] = 0
        flat, hidden = da.reshape(length * b, -1), self.before.reshape(length * b, u)
        if self.cell == "gru":
            reset = (a[:, :, u : 2 * u] * self.before).reshape(length * b, u)
            dR = np.hstack([hidden.T @ flat[:, : 2 * u], reset.T @ flat[:, 2 * u :]])
        else:
            dR = hidden.T @ flat
        grads[f"{self.name}_kernel"] = (self.x.reshape(length * b, dim).T @ flat).astype(np.float32)
        grads[f"{self.name}_recurrent"] = dR.astype(np.float32)
        grads[f"{self.name}_bias"] = flat.sum(axis=0, keepdims=True).astype(np.float32)
        dx = (flat @ W.T).reshape(length, b, dim)
        if self.in_mask is not None:
            dx *= self.in_mask
        return dx


class Bidirectional(Layer):
    """A forward and a backward recurrent layer, outputs concatenated.

    Takes vector sequences or the ``(position, sequence, value)`` output of another one.
    """

    def __init__(self, name, cell, units, sequences, dropout, recurrent_dropout):
        self.fwd = Recurrent(f"{name}_fwd", cell, units, False, sequences, dropout, recurrent_dropout)
        self.bwd = Recurrent(f"{name}_bwd", cell, units, True, sequences, dropout, recurrent_dropout)
        self.units = units

    def init(self, rng, params, in_shape):
        out = self.fwd.init(rng, params, in_shape)
        self.bwd.init(rng, params, in_shape)
        return out[:-1] + (2 * out[-1],)

    def forward(self, params, x, train, rng):
        self.index = None
        if isinstance(x, Sequences):
            self.shape, self.index = x.rows.shape, np.ascontiguousarray(x.index().T)
            x = x.rows[self.index]
        return np.concatenate(
            [self.fwd.forward(params, x, train, rng), self.bwd.forward(params, x, train, rng)], axis=-1
        )

    def backward(self, params, grads, dy):
        u = self.units
        dx = self.fwd.backward(params, grads, dy[..., :u])
        dx += self.bwd.backward(params, grads, dy[..., u:])
        if self.index is None:
            return dx
        rows = np.zeros(self.shape, dtype=dx.dtype)
        add_rows(rows, self.index.ravel(), dx.reshape(-1, self.shape[1]))
        return rows
