"""A bidirectional LSTM over characters with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

SYMBOLS = 129  # ASCII, and one for every byte beyond it


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class CharTagger:
    """Tags each byte of equally long windows. Both directions run side by side, the second over the reversed window."""

    def __init__(self, tags: int, hidden: int = 16, embedding: int = 12, seed: int = 0):
        random = np.random.default_rng(seed)
        shape = lambda *s, scale: (random.standard_normal(s) * scale).astype(np.float32)
        self.hidden = hidden
        self.weights = {
            "embed": shape(SYMBOLS, embedding, scale=0.5),
            "enter": shape(2, embedding, 4 * hidden, scale=embedding**-0.5),
            "recur": shape(2, hidden, 4 * hidden, scale=hidden**-0.5),
            "bias": np.zeros((2, 1, 4 * hidden), np.float32),
            "out": shape(2 * hidden, tags, scale=(2 * hidden) ** -0.5),
            "out_bias": np.zeros(tags, np.float32),
            "moves": np.zeros((tags, tags), np.float32),
        }
        self.weights["bias"][:, :, hidden : 2 * hidden] = 1  # remember at first

    def _run(self, windows: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs (time, direction, window, :), hidden states joined by direction, and tag scores (time, window, tag)."""
        w, h = self.weights, self.hidden
        seen = w["embed"][np.minimum(windows, SYMBOLS - 1).T]
        inputs = np.stack([seen, seen[::-1]], axis=1)
        entered = inputs @ w["enter"] + w["bias"]
        state = cell = np.zeros((2, windows.shape[0], h), np.float32)
        states = np.empty((len(inputs), *state.shape), np.float32)
        for t, z in enumerate(entered):
            z = z + state @ w["recur"]
            gates, new = _sigmoid(z[..., : 3 * h]), np.tanh(z[..., 3 * h :])
            before, past = cell, state
            cell = gates[..., h : 2 * h] * cell + gates[..., :h] * new
            shown = np.tanh(cell)
            state = states[t] = gates[..., 2 * h :] * shown
            if keep is not None:
                keep.append((gates, new, before, shown, past))
        both = np.concatenate([states[:, 0], states[::-1, 1]], axis=-1)
        return inputs, both, both @ w["out"] + w["out_bias"]

    def tag(self, windows: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window (window, time)."""
        scores = self._run(windows)[2]
        best, came = scores[0], []
        for score in scores[1:]:
            paths = best[:, :, None] + self.weights["moves"]
            came.append(paths.argmax(1))
            best = paths.max(1) + score
        tags = [best.argmax(1)]
        for back in reversed(came):
            tags.append(np.take_along_axis(back, tags[-1][:, None], 1)[:, 0])
        return np.stack(tags[::-1], axis=1)

    def gradients(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log likelihood of the windows' tags."""
        w, h, kept = self.weights, self.hidden, []
        inputs, both, scores = self._run(windows, kept)
        moves, steps, count = w["moves"], len(scores), len(windows)
        ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
        for score in scores[1:]:
            ahead.append(_log_sum(ahead[-1][:, :, None] + moves, 1) + score)
        for score in scores[:0:-1]:
            behind.append(_log_sum(moves + (score + behind[-1])[:, None, :], 2))
        ahead, behind = np.stack(ahead), np.stack(behind[::-1])
        total = _log_sum(ahead[-1], 1)
        wrong = np.exp(ahead + behind - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None]).sum((0, 1))
        np.subtract.at(pairs, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        wrong[np.arange(steps)[:, None], np.arange(count), tags.T] -= 1
        wrong /= count
        found = {"moves": pairs / count, "out": np.tensordot(both, wrong, ((0, 1), (0, 1))), "out_bias": wrong.sum((0, 1))}
        back = wrong @ w["out"].T
        back = np.stack([back[..., :h], back[::-1, :, h:]], axis=1)
        into, next_state, next_cell = np.empty((steps, 2, count, 4 * h), np.float32), 0, 0
        recur = np.zeros_like(w["recur"])
        for t in range(steps - 1, -1, -1):
            gates, new, before, shown, past = kept[t]
            take, hold, show = gates[..., :h], gates[..., h : 2 * h], gates[..., 2 * h :]
            d_state = back[t] + next_state
            d_cell = next_cell + d_state * show * (1 - shown**2)
            d_gates = np.concatenate([d_cell * new, d_cell * before, d_state * shown], axis=-1) * gates * (1 - gates)
            into[t] = np.concatenate([d_gates, d_cell * take * (1 - new**2)], axis=-1)
            recur += past.swapaxes(1, 2) @ into[t]
            next_state, next_cell = into[t] @ w["recur"].swapaxes(1, 2), d_cell * hold
        d_inputs = into @ w["enter"].swapaxes(1, 2)
        found |= {"recur": recur, "bias": into.sum((0, 2))[:, None], "enter": np.einsum("tdbe,tdbg->deg", inputs, into, optimize=True)}
        found["embed"] = np.zeros_like(w["embed"])
        np.add.at(found["embed"], np.minimum(windows, SYMBOLS - 1).T, d_inputs[:, 0] + d_inputs[::-1, 1])
        return found

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 64, rate: float = 0.02, seed: int = 0) -> CharTagger:
        """Adam over random batches, the rate falling to nothing."""
        random = np.random.default_rng(seed)
        mean, spread = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = random.integers(0, len(windows), batch)
            found = self.gradients(windows[rows], tags[rows])
            norm = np.sqrt(sum(float((g**2).sum()) for g in found.values()))
            for name, g in found.items():
                g = g * min(1.0, 5 / (norm + 1e-9))
                mean[name] = 0.9 * mean[name] + 0.1 * g
                spread[name] = 0.99 * spread[name] + 0.01 * g**2
                move = mean[name] / (1 - 0.9**step) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] -= (rate * (1 - step / (steps + 1)) * move).astype(np.float32)
        return self
