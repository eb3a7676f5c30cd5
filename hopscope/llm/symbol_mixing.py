"""Chances of symbols after the symbols before them, by mixed bit predictors.

A symbol is a number; frequent ones should have low numbers. It is told bit by
bit: six bits for its length, then the bits below its leading one. Three contexts
predict each bit: none, a context, and a longer one. A weight set chosen by how
often the contexts were seen mixes the predictions in the logistic domain, and a
last table corrects the mix by how often such predictions came true. Weights and
corrections are learnt online: every bit is predicted before it is learnt from.

Contexts are counted over all training text. An occurrence in training text is
predicted from the counts without itself, so training and other text compare.
"""

from __future__ import annotations

import numpy as np

CELL_BITS = 10  # without a context, symbols that differ only in later bits are equally likely
N_CELLS = 64 << CELL_BITS
_SURE = 6  # confidence classes of a context
_CELLS = 16  # of the correction table, for each bit favoured
_BATCH = 1 << 14
_SURE_CLASS = np.minimum(np.log2(np.arange(32) + 1), _SURE - 1).astype(np.int32)  # by how often it was seen
_LEARN = 0.1


def cells(symbols: np.ndarray) -> np.ndarray:
    """The cell of each symbol: its length and first bits."""
    length, low = _parts(symbols)
    return length << CELL_BITS | np.where(length > CELL_BITS, low >> np.maximum(length - CELL_BITS, 0),
                                          low << np.maximum(CELL_BITS - length, 0))


def _parts(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    number = symbols.astype(np.int64) + 1
    length = np.frexp(number.astype(float))[1].astype(np.int64) - 1
    return length, number - (1 << length)


def _hashed(values: np.ndarray) -> np.ndarray:
    """Integers as 31 bits; a group holds so few contexts that two of them hardly ever meet."""
    return ((values.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)


class Mixer:
    """Gated weights and the correction table of one group of contexts."""

    def __init__(self, rate: float = _LEARN):
        self.rate = rate
        self.weights = np.repeat(np.float32([[0.0], [0.3], [0.7]]), _SURE**2, 1)  # at first the longest context decides
        # How often predictions came true, by weight set and by how much they favoured a bit.
        self.right = np.tile(20 / (1 + np.exp(-np.arange(_CELLS) / 2 - 0.25)), (_SURE**2, 1))
        self.tried = np.full(self.right.shape, 20.0)

    def log_chances(self, inputs: np.ndarray, gate: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Natural logarithms of the chances of bits, learnt from ``counts`` times each.

        ``inputs`` speak for the bit that came; for the other bit they change sign.
        """
        found = np.empty(len(gate), np.float32)
        for start in range(0, len(gate), _BATCH):
            x, g, n = (part[..., start:start + _BATCH] for part in (inputs, gate, counts))
            dot = np.clip(sum(v * w.take(g) for v, w in zip(x, self.weights)), -7.99, 7.99)
            mixed = 1 / (1 + np.exp(-dot))
            cell = g * (2 * _CELLS) + np.floor(dot * 2).astype(np.int32) + _CELLS
            favoured = (self.right / self.tried).astype(np.float32)
            refined = np.hstack([1 - favoured[:, ::-1], favoured]).ravel()[cell]
            # The correction table is too coarse for near-certain bits.
            found[start:start + _BATCH] = np.where(np.abs(dot) < 5, (mixed + refined) / 2, mixed)
            if self.rate:
                total = np.bincount(cell, n, _SURE**2 * 2 * _CELLS).reshape(-1, 2 * _CELLS)
                wrong = n * (1 - mixed)
                step = np.stack([np.bincount(g, wrong * v, _SURE**2) for v in x])
                self.weights += (self.rate * step / np.maximum(total.sum(1), 1)).astype(np.float32)
                self.right += total[:, _CELLS:]
                self.tried += total[:, _CELLS:] + total[:, _CELLS - 1::-1]
        return np.log(found)


def _node_counts(keys: np.ndarray, counts: np.ndarray, shift: int) -> np.ndarray:
    """For sorted keys, the count of all that share the bits above ``shift``."""
    high = keys >> shift
    new = np.flatnonzero(np.concatenate([[True], high[1:] != high[:-1]]))
    return np.repeat(np.add.reduceat(counts, new), np.diff(np.append(new, len(keys))))


def score_symbols(context: np.ndarray, longer: np.ndarray, symbols: np.ndarray, training: np.ndarray,
                  below: np.ndarray, mixer: Mixer) -> np.ndarray:
    """The log10 chance of each symbol; all occurrences of a context must be there.

    ``longer`` tells apart the longer contexts that share a ``context``. ``training``
    marks the occurrences that are counted. ``below`` holds, for each cell, the count
    of all symbols in lower cells, and the count of all at its end.
    """
    if not len(symbols):
        return np.zeros(0)
    length, low = _parts(symbols)
    most = max(int(length.max()), CELL_BITS)
    bits = 6 + most
    code = length << most | low << most - length
    two, where = np.unique(_hashed(context) << 31 | _hashed(longer), return_inverse=True)
    one = np.cumsum(np.diff(two >> 31, prepend=-1) != 0)
    keys, place = np.unique(where << bits + 1 | code << 1 | training, return_inverse=True)
    del length, low, two, where, code
    own = (keys & 1).astype(np.int32)
    counts = np.bincount(place, minlength=len(keys)).astype(np.int32) * own
    place = place.astype(np.int32)
    pairs, pair = np.unique(one[keys >> bits + 1] << bits | keys >> 1 & (1 << bits) - 1, return_inverse=True)
    pair_counts = np.bincount(pair, counts, len(pairs)).astype(np.int32)
    others = np.bincount(pair, 1 - own, len(pairs)).astype(np.int32)
    pair, total, rows = pair.astype(np.int32), np.zeros(len(keys)), np.arange(len(keys), dtype=np.int32)
    length = (keys >> most + 1 & 63).astype(np.int32)
    cell = (keys >> most - CELL_BITS + 1 & N_CELLS - 1).astype(np.int32)
    seen_one, seen_two = _node_counts(pairs, pair_counts, bits), _node_counts(keys, counts, bits + 1)
    live = rows
    for depth in range(bits):
        cell_shift = 6 + CELL_BITS - depth  # cells under this node, as a power of two
        nodes = np.diff(below[::1 << max(cell_shift, 0)])
        live = live[length[live] + 6 > depth]
        n_one = seen_one.take(pair.take(live)) - own.take(live)
        alone = n_one <= 0
        ended, live, n_one = live[alone], live[~alone], n_one[~alone].astype(np.float32)
        if cell_shift > 0:
            total[rows[ended]] += (np.log((below[cell[ended] + 1] - below[cell[ended]]) / nodes[cell[ended] >> cell_shift])
                                   - np.log(2) * np.maximum(length[ended] - CELL_BITS, 0))
        else:
            total[rows[ended]] -= np.log(2) * (length[ended] + 6 - depth)
        if depth > 5 and depth % 3 == 0:
            # Drop the nodes where no bit is left to predict, or none from this context.
            kept = (seen_one > (_node_counts(pairs, others, bits - depth) == 0)) & ((pairs >> most & 63) + 6 > depth)
            stays = kept[pair]
            live = (np.cumsum(stays, dtype=np.int32) - 1)[live]
            pair = (np.cumsum(kept, dtype=np.int32) - 1)[pair[stays]]
            pairs, pair_counts, others, seen_one = (x[kept] for x in (pairs, pair_counts, others, seen_one))
            keys, counts, own, rows, cell, length, seen_two = (
                x[stays] for x in (keys, counts, own, rows, cell, length, seen_two))
        if not len(live):
            break
        next_one, next_two = _node_counts(pairs, pair_counts, bits - depth - 1), _node_counts(keys, counts, bits - depth)
        if cell_shift > 0:
            halves = np.diff(below[::1 << cell_shift - 1]).reshape(-1, 2) / np.maximum(nodes, 1)[:, None]
            half = cell.take(live) >> cell_shift - 1
            chance, other = (x.astype(np.float32).ravel().take(half) for x in (halves, halves[:, ::-1]))
            at, open_ = live, other > 0  # else no symbol has the other bit
            if not open_.all():
                at, n_one, chance, other = (x[open_] for x in (live, n_one, chance, other))
        else:
            at, chance, other = live, np.float32(0.5), np.float32(0.5)
        mine = own.take(at)
        n_two = (seen_two.take(at) - mine).astype(np.float32)
        inputs = np.empty((3, len(at)), np.float32)
        inputs[0] = chance / other
        for k, n, taken in ((1, n_one, next_one.take(pair.take(at))), (2, n_two, next_two.take(at))):
            taken = (taken - mine).astype(np.float32)
            chance, other = (taken + chance) / (n + 1), (n - taken + other) / (n + 1)
            inputs[k] = chance / other
        gate = _SURE_CLASS[np.minimum(n_one, 31).astype(np.int32)] * _SURE + _SURE_CLASS[np.minimum(n_two, 31).astype(np.int32)]
        total[rows[at]] += mixer.log_chances(np.log(inputs, out=inputs), gate, counts.take(at).astype(np.float32))
        seen_one, seen_two = next_one, next_two
    return (total / np.log(10))[place]
