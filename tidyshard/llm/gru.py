"""A bidirectional gated recurrent network over bytes, trained in numpy."""

from __future__ import annotations

import numpy as np

WINDOW = 64  # bytes that the network reads at a time; 0 fills what is missing
HIDDEN = 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Direction:
    """One reading direction.  ``inputs`` holds, for each byte, what it adds to
    the update gate, the reset gate and the candidate state."""

    def __init__(self, rng: np.random.Generator, hidden: int):
        self.weights = {"inputs": rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32),
                        "states": rng.normal(0, hidden ** -0.5, (hidden, 3 * hidden)).astype(np.float32)}
        self.hidden = hidden

    def read(self, steps: np.ndarray, kept: list | None = None) -> np.ndarray:
        """States after each step of ``steps`` (time, rows), as (time, unit, row);
        ``kept`` gathers what ``learn`` needs."""
        n, rows = self.hidden, steps.shape[1]
        inputs, to_all = np.ascontiguousarray(self.weights["inputs"].T), np.ascontiguousarray(self.weights["states"].T)
        inputs[:2 * n] *= 0.5  # the logistic function of x is (1 + tanh(x / 2)) / 2
        to_all[:2 * n] *= 0.5
        states = np.zeros((len(steps) + 1, n, rows), np.float32)
        x, h, work = (np.empty((k * n, rows), np.float32) for k in (3, 3, 1))
        for t, column in enumerate(steps):
            before, after = states[t], states[t + 1]
            np.take(inputs, column, axis=1, out=x, mode="clip")
            np.matmul(to_all, before, out=h)
            gates, new = x[:2 * n], x[2 * n:]
            gates += h[:2 * n]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            update, reset = gates[:n], gates[n:]
            np.multiply(reset, h[2 * n:], out=work)
            new += work
            np.tanh(new, out=new)
            np.subtract(before, new, out=work)
            work *= update
            np.add(new, work, out=after)
            if kept is not None:
                kept.append((update.copy(), reset.copy(), new.copy(), h[2 * n:].copy()))
        return states

    def learn(self, steps: np.ndarray, states: np.ndarray, kept: list, errors: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients by backpropagation through time; ``errors`` are those of the states."""
        n = self.hidden
        to_inputs = np.empty((len(steps), 3 * n, steps.shape[1]), np.float32)
        to_states = np.empty_like(to_inputs)
        carried = np.zeros_like(errors[0])
        for t in reversed(range(len(steps))):
            update, reset, new, h = kept[t]
            error = errors[t] + carried
            candidate = error * (1 - update) * (1 - new * new)
            to_inputs[t, :n] = error * (states[t] - new) * update * (1 - update)
            to_inputs[t, n:2 * n] = candidate * h * reset * (1 - reset)
            to_inputs[t, 2 * n:] = candidate
            to_states[t, :2 * n] = to_inputs[t, :2 * n]
            to_states[t, 2 * n:] = candidate * reset
            carried = error * update + self.weights["states"] @ to_states[t]
        by_row = lambda x: x.transpose(0, 2, 1).reshape(-1, x.shape[1])
        order = np.argsort(steps.ravel(), kind="stable")
        used, first = np.unique(steps.ravel()[order], return_index=True)
        inputs = np.zeros_like(self.weights["inputs"])
        inputs[used] = np.add.reduceat(by_row(to_inputs)[order], first)
        return {"inputs": inputs, "states": by_row(states[:-1]).T @ by_row(to_states)}


class ByteTagger:
    """Gives every byte of a window a probability for each class."""

    def __init__(self, classes: int, seed: int = 7, hidden: int = HIDDEN):
        rng = np.random.default_rng(seed)
        self.forward, self.backward = Direction(rng, hidden), Direction(rng, hidden)
        self.top = {"weights": rng.normal(0, 0.3, (2 * hidden, classes)).astype(np.float32), "bias": np.zeros(classes, np.float32)}

    def _label(self, ahead: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        both = np.concatenate([ahead[1:], back[:0:-1]], axis=1)
        raised = self.top["weights"].T @ both
        raised += self.top["bias"][:, None]
        raised -= raised.max(axis=1, keepdims=True)
        np.exp(raised, out=raised)
        raised /= raised.sum(axis=1, keepdims=True)
        return both, raised

    def tag(self, windows: np.ndarray) -> np.ndarray:
        """Class probabilities (time, class, row) for byte windows (rows, time)."""
        steps = np.ascontiguousarray(windows.T)
        return self._label(self.forward.read(steps), self.backward.read(steps[::-1]))[1]

    def gradients(self, windows: np.ndarray, classes: np.ndarray, weights: np.ndarray) -> tuple[float, list[tuple[dict, dict]]]:
        """Loss and gradients if every byte of a row should get the row's class."""
        steps = np.ascontiguousarray(windows.T)
        runs = []
        for direction, order in ((self.forward, steps), (self.backward, steps[::-1])):
            kept: list = []
            runs.append((direction, order, direction.read(order, kept), kept))
        both, chances = self._label(runs[0][2], runs[1][2])
        share = (steps > 0) * weights
        share = (share / share.sum()).astype(np.float32)
        rows = np.arange(len(classes))
        loss = -float((share * np.log(chances[:, classes, rows] + 1e-9)).sum())
        error = chances * share[:, None, :]
        error[:, classes, rows] -= share
        top = {"weights": np.einsum("tur,tcr->uc", both, error, optimize=True), "bias": error.sum(axis=(0, 2))}
        down = self.top["weights"] @ error
        n = self.forward.hidden
        parts = (down[:, :n], down[::-1, n:])
        return loss, [(self.top, top)] + [(d.weights, d.learn(order, states, kept, part)) for (d, order, states, kept), part in zip(runs, parts)]

    def train(self, windows: np.ndarray, sizes: np.ndarray, classes: np.ndarray, steps: int = 500, rows: int = 128, rate: float = 0.02, seed: int = 7) -> None:
        """Fit by Adam on random batches.  ``sizes`` and ``classes`` give each text's number
        of windows and its class.  Texts are drawn first and then a window of each, so long
        texts count no more than short ones; rare classes weigh as much as common ones."""
        rng, moments = np.random.default_rng(seed), {}
        balance = len(classes) / np.maximum(1, np.bincount(classes))
        starts = np.cumsum(sizes) - sizes
        for step in range(1, steps + 1):
            some = rng.integers(0, len(classes), rows)
            drawn = starts[some] + rng.integers(0, sizes[some])
            _, found = self.gradients(windows[drawn], classes[some], balance[classes[some]])
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for group, (weights, slopes) in enumerate(found):
                for name, slope in slopes.items():
                    mean, square = moments.get((group, name), (0, 0))
                    mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
                    moments[group, name] = mean, square
                    weights[name] -= (pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
