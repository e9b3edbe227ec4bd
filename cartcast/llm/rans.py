"""Static, interleaved rANS (range asymmetric numeral systems) coding (Duda, 2013; Giesen, 2014).

Symbol ``n`` is assigned to lane ``n % num_lanes``. Each lane has a 64-bit state and all lanes share
one stream of 32-bit words, so one vectorised operation advances every lane by one symbol.
"""

from functools import cached_property

import numpy as np

from cartcast.errors import InputError

SCALE_BITS = 20

# Between symbols, each state stays within [2**31, 2**63).
_STATE_LOWER_BOUND = 2**31

# A lane's final state takes 8 bytes, an overhead of 1/8 bit per symbol at this lane length.
_SYMBOLS_PER_LANE = 512


class FrequencyTable:
    """Symbol frequencies summing to ``2**SCALE_BITS``. Zero-frequency symbols cannot be encoded."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = np.asarray(frequencies, np.uint64)
        if self.frequencies.sum() != 2**SCALE_BITS:
            raise InputError(f"The frequencies do not add up to {2**SCALE_BITS}")
        self._starts = self.frequencies.cumsum() - self.frequencies

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Reserve one slot per observed symbol and allocate the rest in proportion to ``counts``."""
        is_observed = counts > 0
        free_slots = 2**SCALE_BITS - np.count_nonzero(is_observed)
        if free_slots < 0:
            raise ValueError(f"At most {2**SCALE_BITS} distinct symbols can be encoded")
        cumulative_slots = np.rint(
            counts.cumsum() / max(counts.sum(), 1) * free_slots
        ).astype(np.int64)
        cumulative_slots[-1] = free_slots
        return cls(is_observed + np.diff(cumulative_slots, prepend=0))

    @cached_property
    def _symbol_of_slot(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return symbols.repeat(self.frequencies.astype(np.intp))

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``symbols`` and return the final lane states and word stream for ``decode``."""
        num_lanes = max(1, len(symbols) // _SYMBOLS_PER_LANE)
        states = np.full(num_lanes, _STATE_LOWER_BOUND, np.uint64)
        emitted = [np.empty(0, np.uint32)]
        for start in reversed(range(0, len(symbols), num_lanes)):
            batch = symbols[start : start + num_lanes].astype(np.intp)
            state = states[: len(batch)]
            frequency = self.frequencies.take(batch)
            if not frequency.all():
                raise ValueError("A symbol has no frequency in the table")
            overflow_lanes = np.flatnonzero(state >= frequency << (63 - SCALE_BITS))
            overflow_states = state.take(overflow_lanes)
            emitted.append(overflow_states.astype(np.uint32))
            state[overflow_lanes] = overflow_states >> 32
            quotient, remainder = np.divmod(state, frequency)
            np.add(
                quotient << SCALE_BITS, remainder + self._starts.take(batch), out=state
            )
        return states, np.concatenate(emitted[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Decode ``count`` symbols. Raises unless every lane ends in the encoder's initial state."""
        states = states.astype(np.uint64)
        symbols = np.empty(count, np.uint32)
        cursor = 0
        for start in range(0, count, len(states)):
            state = states[: count - start]
            slot = state & (2**SCALE_BITS - 1)
            batch = self._symbol_of_slot.take(slot.view(np.int64)).astype(np.intp)
            symbols[start : start + len(batch)] = batch
            scaled = self.frequencies.take(batch) * (state >> SCALE_BITS)
            np.add(scaled, slot - self._starts.take(batch), out=state)
            underflow_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            if cursor + len(underflow_lanes) > len(words):
                raise InputError("The coded words end too early")
            state[underflow_lanes] = (
                state.take(underflow_lanes) << 32
                | words[cursor : cursor + len(underflow_lanes)]
            )
            cursor += len(underflow_lanes)
        if cursor != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise InputError("The coded words do not match the frequency table")
        return symbols
