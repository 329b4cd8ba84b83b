"""BPE merges compiled into a deterministic transducer that counts tokens.

Input symbols are bytes with an end-of-word flag. A state is the suffix of the current word whose tokenization a
later byte could still change, and a transition emits the number of tokens it finalises. This relies on BPE giving
the same tokens when the two sides of a token boundary are tokenized separately (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). The full transducer is huge, so transitions are compiled lazily.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np

from pointframe.llm.tokenizer import bytes_to_unicode

START = 0
WORD_END = 256
MAX_TRANSITIONS = 1 << 20

_BYTE_ALPHABET = bytes_to_unicode(bytes(range(256)))
_SYMBOL_BITS, _COUNT_BITS = 9, 16
_NO_MERGE = 1 << 30
_ABSENT = -1


class _TransitionTable:
    """A hash table of transitions with vectorized lookups and inserts, using open addressing with linear probing."""

    def __init__(self, bits: int = 16):
        self._bits, self.size = bits, 0
        self._entries = np.full((1 << bits, 2), _ABSENT, np.int64)

    def _search(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot and entry for each key. A missing key resolves to the empty slot it would occupy."""
        mask = len(self._entries) - 1
        slots = (keys * 0x2545F4914F6CDD1D) >> (64 - self._bits) & mask
        entries = self._entries.take(slots, axis=0)
        unresolved = np.flatnonzero(entries[:, 0] != keys)
        while len(unresolved := unresolved[entries[unresolved, 0] != _ABSENT]):
            slots[unresolved] = (slots[unresolved] + 1) & mask
            entries[unresolved] = self._entries.take(slots[unresolved], axis=0)
            unresolved = unresolved[entries[unresolved, 0] != keys[unresolved]]
        return slots, entries

    def get(self, keys: np.ndarray) -> np.ndarray:
        return self._search(keys)[1][:, 1]

    def add(self, entries: np.ndarray) -> None:
        """Insert (key, value) rows. The keys must not already be in the table."""
        self.size += len(entries)
        if 3 * self.size > len(self._entries):
            entries = np.concatenate(
                [self._entries[self._entries[:, 0] != _ABSENT], entries]
            )
            self._bits = (3 * self.size).bit_length()
            self._entries = np.full((1 << self._bits, 2), _ABSENT, np.int64)
        while len(entries):
            slots, first_indices = np.unique(
                self._search(entries[:, 0])[0], return_index=True
            )
            self._entries[slots] = entries[first_indices]
            entries = np.delete(entries, first_indices, axis=0)


class CountingTransducer:
    """A lazily compiled token-counting transducer. States are integer ids; ``pending`` holds each state's text."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        self._suffix = model.get("end_of_word_suffix") or ""
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        tokens = (token.removesuffix(self._suffix) for token in model["vocab"])
        self._unfinished = {
            token[:length] for token in tokens for length in range(len(token))
        }
        self._boundaries = lru_cache(maxsize=1 << 16)(self._inner_boundaries)
        self._forget()

    def _forget(self) -> None:
        self.pending, self._states, self._transitions = (
            [""],
            {"": START},
            _TransitionTable(),
        )

    def limit_memory(self) -> None:
        """Clear the transition cache if it exceeds ``MAX_TRANSITIONS``. Clearing invalidates all state ids."""
        if self._transitions.size > MAX_TRANSITIONS:
            self._forget()

    def state(self, pending: str) -> int:
        """Return the state id for the ``pending`` text, creating the state if needed."""
        state_id = self._states.setdefault(pending, len(self.pending))
        if state_id == len(self.pending):
            self.pending.append(pending)
        return state_id

    def _merge(self, tokens: list[str]) -> list[str]:
        get_rank = self._ranks.get
        ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            i = ranks.index(min_rank)
            tokens[i] += tokens.pop(i + 1)
            del ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank((tokens[i - 1], tokens[i]), _NO_MERGE)
            if i < len(ranks):
                ranks[i] = get_rank((tokens[i], tokens[i + 1]), _NO_MERGE)
        return tokens

    def _inner_boundaries(self, text: str) -> tuple[int, ...]:
        return tuple(accumulate(map(len, self._merge(list(text))), initial=0))

    def _compile(self, key: int) -> int:
        """Compile a bit-packed (state, symbol) ``key`` into a bit-packed (next state, token count) transition."""
        state, symbol = divmod(key, 1 << _SYMBOL_BITS)
        text = self.pending[state] + _BYTE_ALPHABET[symbol % WORD_END]
        if symbol >= WORD_END:
            return START << _COUNT_BITS | len(
                self._merge([*text[:-1], text[-1] + self._suffix])
            )
        # For any continuation, a token starts at one of these offsets. Boundaries shared by all candidates are final.
        candidates = [
            self._boundaries(text[:i])
            for i in range(len(text) + 1)
            if text[i:] in self._unfinished
        ]
        finalised_end = max(set(candidates[0]).intersection(*candidates[1:]))
        return self.state(text[finalised_end:]) << _COUNT_BITS | candidates[0].index(
            finalised_end
        )

    def _step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = states << _SYMBOL_BITS | symbols
        transitions = self._transitions.get(keys)
        if len(missing := np.flatnonzero(transitions == _ABSENT)):
            new_keys, inverse = np.unique(keys[missing], return_inverse=True)
            new_transitions = np.array(
                [self._compile(key) for key in new_keys.tolist()]
            )
            self._transitions.add(np.column_stack([new_keys, new_transitions]))
            transitions[missing] = new_transitions[inverse]
        return transitions >> _COUNT_BITS, transitions & ((1 << _COUNT_BITS) - 1)

    def run(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process spans of ``symbols`` in lockstep, each from its own state. Return final states and token counts."""
        order = np.argsort(starts - ends)
        starts, lengths, states = starts[order], (ends - starts)[order], states[order]
        counts = np.zeros(len(order), np.int64)
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            states[:n_active], emitted = self._step(
                states[:n_active], symbols[step:].take(starts[:n_active])
            )
            counts[:n_active] += emitted
        inverse_order = np.argsort(order)
        return states[inverse_order], counts[inverse_order]


@lru_cache(maxsize=1)
def load_transducer(definition: str) -> CountingTransducer:
    """Load the transducer, cached per process so that compiled transitions are reused across tasks."""
    return CountingTransducer(definition)
