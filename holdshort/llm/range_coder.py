"""An adaptive context-mixing range coder for one block of token IDs.

The model mixes three next-token predictors: token frequencies so far (order 0), the usual successor
of the previous token (order 1) and the usual successor of the previous two (order 2). Mixing
weights are learned online, separately for each confidence level of the two contexts. The decoder
rebuilds the same model from the tokens it has decoded, so no model is stored.

A block is split into lanes with independent coder state and a shared model, so one vectorized step
encodes a token in every lane. Integer-only arithmetic makes the output identical across machines.
"""

import struct
import zlib

import numpy as np

from holdshort.errors import require
from holdshort.llm import runs

ID_LIMIT = 1 << 20
# Not a power of two, to avoid cache line conflicts between the lanes of one step.
LANE_LENGTH = 500

# Token count, and byte size of the compressed tables (distinct token IDs and per-lane word counts).
_HEADER = struct.Struct("<II")
# Each lane's range stays between 2**30 and 2**62, and is renormalised one 32-bit word at a time.
_LOW_BITS, _WORD_BITS = 30, 32
_LOW_MASK = (1 << _LOW_BITS) - 1
_WORD_MASK = (1 << _WORD_BITS) - 1
_FULL_RANGE = 1 << (_LOW_BITS + _WORD_BITS)
_WEIGHT_BITS = 8
_CONFIDENCE_BITS = 3
_PAIR_BITS = 18
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
# Recompute frequencies and weights after these steps, most often early on when data is scarce.
_REFRESH_STEPS = frozenset({1, 2, 4, 8, 16, 32, 64, 128, 256})


def encode(ids: np.ndarray) -> bytes:
    """Encode a non-empty array of token IDs below `ID_LIMIT`, starting from an untrained model."""
    require(ids.max() < ID_LIMIT, f"token ids must be below {ID_LIMIT}")
    present = np.zeros(int(ids.max()) + 1, bool)
    present[ids] = True
    alphabet, (lanes, steps) = np.flatnonzero(present), _lane_shape(len(ids))
    symbols = (np.cumsum(present, dtype=np.int32) - 1)[ids]
    by_step = (
        np.pad(symbols, (0, lanes * steps - len(ids)), "edge")
        .reshape(lanes, steps)
        .T.copy()
    )

    model = _MixtureModel(len(alphabet), lanes)
    low = np.zeros(lanes, np.int64)
    width = np.full(lanes, _FULL_RANGE)
    words = np.zeros((steps + 1, lanes), np.int64)
    n_words = np.zeros(lanes, np.int64)
    for symbol in by_step:
        start, size = model.interval(symbol)
        scale = width >> model.precision
        low += scale * start
        width = scale * size
        renorm_lanes = np.flatnonzero(width <= _LOW_MASK)
        words[n_words[renorm_lanes], renorm_lanes] = low[renorm_lanes] >> _LOW_BITS
        n_words[renorm_lanes] += 1
        low[renorm_lanes] = (low[renorm_lanes] & _LOW_MASK) << _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS
        model.learn(symbol)
    words[n_words, np.arange(lanes)] = (low + _LOW_MASK) >> _LOW_BITS
    n_words += 1

    stream = words[runs.ranges(np.zeros_like(n_words), n_words), runs.owners(n_words)]
    while (carries := stream >> _WORD_BITS).any():
        stream = (stream & _WORD_MASK) + np.roll(carries, -1)
    tables = zlib.compress(
        np.concatenate([n_words, np.diff(alphabet, prepend=0)]).astype("<u4")
    )
    return _HEADER.pack(len(ids), len(tables)) + tables + stream.astype("<u4").tobytes()


def decode(block: bytes) -> np.ndarray:
    """Decode a block produced by `encode` back into token IDs."""
    count, table_bytes = _HEADER.unpack_from(block)
    lanes, steps = _lane_shape(count)
    tables = np.frombuffer(
        zlib.decompress(block[_HEADER.size : _HEADER.size + table_bytes]), "<u4"
    )
    n_words = tables[:lanes].astype(np.int64)
    alphabet = np.cumsum(tables[lanes:], dtype=np.uint32)
    stream = np.frombuffer(block, "<u4", offset=_HEADER.size + table_bytes).astype(
        np.int64
    )
    # Zero-pad each lane, and read `_LOW_BITS` of lookahead past each word boundary.
    stream = np.insert(stream, np.cumsum(n_words), 0)
    lookahead = (stream << _LOW_BITS) | (
        np.roll(stream, -1) >> (_WORD_BITS - _LOW_BITS)
    )

    model = _MixtureModel(len(alphabet), lanes)
    pos = runs.starts(n_words + 1)
    code = lookahead[pos]
    width = np.full(lanes, _FULL_RANGE)
    by_step = np.empty((steps, lanes), np.uint32)
    for row in by_step:
        scale = width >> model.precision
        symbol = model.symbol_at((code // scale).astype(np.int32))
        start, size = model.interval(symbol)
        code -= scale * start
        width = scale * size
        renorm_lanes = np.flatnonzero(width <= _LOW_MASK)
        pos[renorm_lanes] += 1
        code[renorm_lanes] = (code[renorm_lanes] << _WORD_BITS) | (
            lookahead[pos[renorm_lanes]] & _WORD_MASK
        )
        width[renorm_lanes] <<= _WORD_BITS
        model.learn(symbol)
        row[:] = alphabet.take(symbol)
    return by_step.T.ravel()[:count]


def _lane_shape(count: int) -> tuple[int, int]:
    lanes = -(-count // LANE_LENGTH)
    return lanes, -(-count // lanes)


class _SuccessorTable:
    """Per-context next-symbol prediction and confidence, tracked by a streaming majority vote."""

    def __init__(self, num_contexts: int) -> None:
        self._table = np.zeros(num_contexts, np.int32)

    def predict(self, context: np.ndarray) -> None:
        self._context, entry = context, self._table.take(context)
        self.guess, self.confidence = (
            entry >> _CONFIDENCE_BITS,
            entry.astype(np.int8) & _MAX_CONFIDENCE,
        )

    def learn(self, symbol: np.ndarray) -> np.ndarray:
        """Update the votes with each lane's symbol; return 1 where the prediction was correct."""
        hit = symbol == self.guess
        increment = hit & (self.confidence < _MAX_CONFIDENCE)
        decrement = ~hit & (self.confidence > 0)
        candidate = symbol + decrement * (self.guess - symbol)
        votes = self.confidence + increment.view(np.int8) - decrement.view(np.int8)
        # When several lanes share a context, only the last lane's update is kept.
        self._table[self._context] = (candidate << _CONFIDENCE_BITS) + votes
        return hit.view(np.int8)


class _MixtureModel:
    """Mixture distribution of each lane's next symbol, as integer masses out of `2**precision`.

    A symbol's mass is its order-0 frequency times the order-0 weight, plus the full weight of each
    context that predicts it.
    """

    def __init__(self, num_symbols: int, lanes: int) -> None:
        self._frequency_bits = max(16, (num_symbols - 1).bit_length() + 2)
        self.precision = self._frequency_bits + _WEIGHT_BITS
        self._first = _SuccessorTable(num_symbols)
        self._second = _SuccessorTable(1 << _PAIR_BITS)
        self._counts = np.zeros(num_symbols, np.int64)
        # Outcome counts per mixer state (both confidences, and whether the predictions agree).
        # Columns: neither correct, only order 1 correct, only order 2 correct, both correct.
        self._outcomes = np.zeros((2 << 2 * _CONFIDENCE_BITS, 4), np.int64)
        self._unseen: list[tuple[np.ndarray, ...]] = []
        self._steps = 0
        self._previous = np.zeros(lanes, np.int32)
        self._refresh()
        self._predict(self._previous)

    def interval(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of the coding interval for each lane's symbol."""
        start = self._weight * self._below.take(symbol)
        size = self._weight * self._frequency.take(symbol)
        for prediction, mass in self._guesses:
            start += mass * (prediction < symbol)
            size += mass * (prediction == symbol)
        return start, size

    def symbol_at(self, value: np.ndarray) -> np.ndarray:
        """Return the symbol whose coding interval contains each lane's `value`."""
        (order1, order1_mass), (order2, order2_mass) = self._guesses
        order1_start = self._weight * self._below.take(order1) + order2_mass * (
            order2 < order1
        )
        order2_start = self._weight * self._below.take(order2) + order1_mass * (
            order1 <= order2
        )
        # Subtract the context predictions' mass below `value` to map it onto the order-0 scale.
        context_mass = np.minimum(value - np.minimum(value, order1_start), order1_mass)
        context_mass += np.minimum(value - np.minimum(value, order2_start), order2_mass)
        return self._owner.take((value - context_mass) // self._weight)

    def learn(self, symbol: np.ndarray) -> None:
        """Update the model with each lane's symbol and predict the next one."""
        outcome = 2 * self._second.learn(symbol) + self._first.learn(symbol)
        self._unseen.append((symbol, self._situation, outcome))
        self._steps += 1
        if self._steps in _REFRESH_STEPS:
            self._refresh()
        self._predict(symbol)

    def _predict(self, symbol: np.ndarray) -> None:
        order1, order2 = self._first, self._second
        order1.predict(symbol.astype(np.intp))
        # Hash the last two symbols to an order-2 context using two odd multipliers.
        pair_hash = (
            self._previous.view(np.uint32) * 0x9E3779B1
            + symbol.view(np.uint32) * 0x85EBCA6B
        )
        order2.predict((pair_hash >> (32 - _PAIR_BITS)).astype(np.intp))
        self._previous = symbol
        confidences = (order2.confidence << _CONFIDENCE_BITS) + order1.confidence
        self._situation = 2 * confidences + (order1.guess == order2.guess).view(np.int8)
        self._weight, order1_mass, order2_mass = self._mixes.take(
            self._situation, axis=1
        )
        self._guesses = (order1.guess, order1_mass), (order2.guess, order2_mass)

    def _refresh(self) -> None:
        if self._unseen:
            symbols, states, outcomes = map(
                np.concatenate, zip(*self._unseen, strict=True)
            )
            flat_idx = 4 * states.astype(np.int16) + outcomes
            self._counts += np.bincount(symbols, minlength=len(self._counts))
            self._outcomes += np.bincount(
                flat_idx, minlength=self._outcomes.size
            ).reshape(-1, 4)
            self._unseen.clear()
        counts = 4 * self._counts + 1
        frequency = (
            1 + counts * ((1 << self._frequency_bits) - len(counts)) // counts.sum()
        )
        self._frequency, self._below = np.array(
            [frequency, runs.starts(frequency)], np.int32
        )
        self._owner = np.repeat(np.arange(len(counts), dtype=np.int32), self._frequency)

        # Weight each prediction by its hit rate in that mixer state; order 0 gets the remainder.
        rates = (
            self._outcomes.T
            * ((1 << _WEIGHT_BITS) - 1)
            // (self._outcomes.sum(axis=1) + 1)
        )
        order1_weight = rates[1]
        order2_weight = rates[2] + rates[3]
        order0_weight = (1 << _WEIGHT_BITS) - order1_weight - order2_weight
        masses = (
            weight << self._frequency_bits for weight in (order1_weight, order2_weight)
        )
        self._mixes = np.array([order0_weight, *masses], np.int32)
