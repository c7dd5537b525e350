"""A character tagger: bidirectional LSTM with CRF transitions, trained in numpy."""

from __future__ import annotations

import numpy as np

KINDS = ("email", "ip", "card", "phone")
#: Tag 0 is outside; kind k begins with 2k + 1 and goes on with 2k + 2.
TAGS = 1 + 2 * len(KINDS)
OTHER = "@.-+()_% \n,:;=\"'"
#: Character classes: 0 padding, 1 digit, 2 lower case, 3 upper case, 4 any other, then OTHER.
CLASSES = 5 + len(OTHER)


def character_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    table = np.full(129, 4, np.int64)
    table[48:58], table[97:123], table[65:91] = 1, 2, 3
    for i, c in enumerate(OTHER):
        table[ord(c)] = 5 + i
    return table[np.minimum(codes, 128)]


def allowed_transitions() -> np.ndarray:
    """0 where a tag may follow another, else a large penalty: a kind goes on only from itself."""
    t = np.zeros((TAGS, TAGS))
    for k in range(len(KINDS)):
        t[:, 2 * k + 2] = -1e4
        t[2 * k + 1:2 * k + 3, 2 * k + 2] = 0
    return t


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Parameters: ``wx`` by character class, ``wh``, per direction; ``out``, ``bias``, ``step``."""

    def __init__(self, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.p = {"wx": rng.normal(0, 0.3, (2, CLASSES, 4 * hidden)), "wh": rng.normal(0, 0.2, (2, hidden, 4 * hidden)),
                  "out": rng.normal(0, 0.2, (2 * hidden, TAGS)), "bias": np.zeros(TAGS), "step": np.zeros((TAGS, TAGS))}
        self.p["wx"][:, :, hidden:2 * hidden] += 1.0  # forget gates start open

    def states(self, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """(text, place, 2 * hidden): both directions' states; ``keep`` collects what training needs."""
        n, length = x.shape
        h = c = np.zeros((2, n, self.hidden))
        both = np.stack((x, x[:, ::-1]))
        out = np.empty((2, length, n, self.hidden))
        for t in range(length):
            z = np.stack((self.p["wx"][0][both[0, :, t]], self.p["wx"][1][both[1, :, t]])) + h @ self.p["wh"]
            i, f, o = (sigmoid(z[..., k * self.hidden:(k + 1) * self.hidden]) for k in range(3))
            g = np.tanh(z[..., 3 * self.hidden:])
            new = f * c + i * g
            top = np.tanh(new)
            if keep is not None:
                keep.append((h, c, i, f, o, g, top))
            h, c = o * top, new
            out[:, t] = h
        return np.concatenate((out[0], out[1, ::-1]), axis=2).transpose(1, 0, 2)

    def emissions(self, x: np.ndarray) -> np.ndarray:
        return self.states(x) @ self.p["out"] + self.p["bias"]

    def marginals(self, e: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """CRF forward and backward scores and each place's tag probabilities."""
        step = self.p["step"] + allowed_transitions()
        n, length, _ = e.shape
        a, b = np.empty_like(e), np.zeros_like(e)
        a[:, 0] = e[:, 0] + np.array([0, *[0, -1e4] * len(KINDS)])
        for t in range(1, length):
            a[:, t] = e[:, t] + _logsumexp(a[:, t - 1, :, None] + step, 1)
        for t in range(length - 2, -1, -1):
            b[:, t] = _logsumexp(step + (e[:, t + 1] + b[:, t + 1])[:, None], 2)
        total = _logsumexp(a[:, -1], 1)
        return a, b, np.exp(a + b - total[:, None, None])

    def decode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best tag sequence of each text, and each chosen tag's probability."""
        e = self.emissions(x)
        step = self.p["step"] + allowed_transitions()
        score = e[:, 0] + np.array([0, *[0, -1e4] * len(KINDS)])
        back = np.zeros(e.shape, np.int64)
        for t in range(1, e.shape[1]):
            ways = score[:, :, None] + step
            back[:, t] = ways.argmax(1)
            score = ways.max(1) + e[:, t]
        tags = np.empty(e.shape[:2], np.int64)
        tags[:, -1] = score.argmax(1)
        for t in range(e.shape[1] - 1, 0, -1):
            tags[:, t - 1] = back[np.arange(len(x)), t, tags[:, t]]
        return tags, np.take_along_axis(self.marginals(e)[2], tags[:, :, None], 2)[:, :, 0]

    def gradients(self, x: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log-likelihood of ``tags``, by backpropagation through both directions."""
        kept: list = []
        n, length = x.shape
        s = self.states(x, kept)
        e = s @ self.p["out"] + self.p["bias"]
        a, b, prob = self.marginals(e)
        step = self.p["step"] + allowed_transitions()
        total = _logsumexp(a[:, -1], 1)
        pairs = np.exp(a[:, :-1, :, None] + step + (e + b)[:, 1:, None] - total[:, None, None, None]).sum((0, 1))
        seen = np.zeros((TAGS, TAGS))
        np.add.at(seen, (tags[:, :-1], tags[:, 1:]), 1)
        de = (np.eye(TAGS)[tags] - prob) / n
        g = {"step": (seen - pairs) / n, "bias": de.sum((0, 1)), "out": s.reshape(-1, s.shape[2]).T @ de.reshape(-1, TAGS),
             "wx": np.zeros_like(self.p["wx"]), "wh": np.zeros_like(self.p["wh"])}
        ds = de @ self.p["out"].T
        ds = np.stack((ds[:, :, :self.hidden], ds[:, ::-1, self.hidden:]))
        both = np.stack((x, x[:, ::-1]))
        dh = dc = np.zeros((2, n, self.hidden))
        back = self.p["wh"].transpose(0, 2, 1)
        one_hot = np.eye(CLASSES)
        for t in range(length - 1, -1, -1):
            h, c, i, f, o, gate, top = kept[t]
            dh = dh + ds[:, :, t]
            dc = dc + dh * o * (1 - top ** 2)
            dz = np.concatenate((dc * gate * i * (1 - i), dc * c * f * (1 - f), dh * top * o * (1 - o), dc * i * (1 - gate ** 2)), 2)
            g["wh"] += h.transpose(0, 2, 1) @ dz
            g["wx"] += one_hot[both[:, :, t]].transpose(0, 2, 1) @ dz
            dh, dc = dz @ back, dc * f
        return g

    def train(self, x: np.ndarray, tags: np.ndarray, epochs: int = 8, batch: int = 128, rate: float = 0.03) -> Tagger:
        """Fit by Adam on padded class and tag rows."""
        rng = np.random.default_rng(1)
        m = {k: np.zeros_like(v) for k, v in self.p.items()}
        v = {k: np.zeros_like(w) for k, w in self.p.items()}
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(x))
            for i in range(0, len(x), batch):
                step += 1
                now = rate * (1 - 0.9 * epoch / epochs)
                for k, g in self.gradients(x[order[i:i + batch]], tags[order[i:i + batch]]).items():
                    g = np.clip(g, -1, 1)
                    m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.99 * v[k] + 0.01 * g * g
                    self.p[k] += now * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.99 ** step)) + 1e-8)
        return self
