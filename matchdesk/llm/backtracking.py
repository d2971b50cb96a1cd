"""Backtracking byte-pair encoding (BPE) that produces exactly the same ids as merging by rank.

A token sequence is the encoding of its bytes if and only if every adjacent pair is compatible, meaning
that encoding the pair's bytes in isolation yields the same two tokens. The encoder scans left to right,
tries the tokens matching at each position from longest to shortest, and backtracks when none is
compatible with the previous token. Failed positions are never revisited, so it runs in linear time.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from matchdesk.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)

# A text's token ids are packed into one binary value as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# A token is a string of symbols, one per byte. This offset is added to the last byte of a word.
WORD_END_OFFSET = 256
ALPHABET_SIZE = 2 * WORD_END_OFFSET

_LANE_SYMBOLS = 192

# The compatibility cache is direct-mapped, so it stays at 8 MB. A prime size distributes the pairs evenly.
_TABLE_SLOTS = 1_048_573

# Below this many active pieces, a vectorised step costs more than a scalar step for each piece.
_MIN_VECTORIZED_LANES = 64


class TokenMatcher:
    """An Aho-Corasick automaton that scans right to left to find the tokens starting at each position.

    Each state is a token suffix, with a failure link to its longest proper prefix that is also a state.
    Transitions are stored in one shared array, indexed by the state's base plus the input symbol.
    """

    def __init__(self, tokens: dict[str, int]):
        suffixes = {
            token_text[start:]
            for token_text in tokens
            for start in range(len(token_text))
        }
        states = {suffix: state for state, suffix in enumerate(["", *sorted(suffixes)])}
        failure_links, longest_matches = [0], [-1]
        for suffix in list(states)[1:]:
            prefix = suffix[:-1]
            while prefix not in states:
                prefix = prefix[:-1]
            failure_links.append(states[prefix])
            longest_matches.append(tokens.get(suffix, longest_matches[states[prefix]]))
        self.parents = np.array(
            [states[suffix[1:]] if suffix else -1 for suffix in states], np.int32
        )
        self.bases, self.children = _build_transition_table(
            self.parents[1:], np.array([ord(suffix[0]) for suffix in states if suffix])
        )
        self.fallbacks = np.array(failure_links, np.int32)
        self.longest = np.array(longest_matches, np.int32)
        self.depth = max(map(len, tokens))
        # Maps each token to its longest proper prefix that is also a token, or -1.
        self.shorter = np.full(max(tokens.values()) + 1, -1, np.int32)
        self.shorter[list(tokens.values())] = self.longest[
            self.fallbacks[[states[token_text] for token_text in tokens]]
        ]

    def longest_tokens(self, symbols: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each position.

        The input is split into lanes scanned in lockstep, each starting one maximum token length past its end.
        """
        lane_starts = np.arange(0, len(symbols), _LANE_SYMBOLS)
        positions = (
            np.minimum(lane_starts + _LANE_SYMBOLS + self.depth, len(symbols)) - 1
        )
        states = np.zeros(len(lane_starts), np.int32)
        state_by_position = np.zeros(len(symbols), np.int32)
        while len(positions):
            children = self.children.take(
                self.bases.take(states) + symbols.take(positions)
            )
            has_transition = self.parents.take(children) == states
            states = np.where(has_transition, children, self.fallbacks.take(states))
            state_by_position[
                np.minimum(positions, lane_starts + (_LANE_SYMBOLS - 1))
            ] = states
            positions -= has_transition
            if not (is_active := positions >= lane_starts).all():
                states = states[is_active]
                positions = positions[is_active]
                lane_starts = lane_starts[is_active]
        return self.longest.take(state_by_position)


def _build_transition_table(
    parents: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the base and child arrays from each non-root state's parent and incoming symbol.

    A state is allocated slots only for the range of its outgoing symbols.
    """
    min_symbols = np.full(len(parents) + 1, ALPHABET_SIZE)
    max_symbols = np.full(len(parents) + 1, -1)
    np.minimum.at(min_symbols, parents, symbols)
    np.maximum.at(max_symbols, parents, symbols)
    offsets = lengths_to_offsets(np.maximum(max_symbols - min_symbols + 1, 0))
    bases = offsets[:-1] - min_symbols
    children = np.zeros(offsets[-1] + ALPHABET_SIZE, np.int32)
    children[bases[parents] + symbols] = np.arange(1, len(parents) + 1)
    return bases.astype(np.int32), children


class BacktrackingEncoder:
    """BPE encoder for pre-tokenised pieces.

    ``symbols`` maps each token id to its symbol string; ``merges`` maps a pair of ids to their merged
    id, which is greater than both.
    """

    def __init__(self, symbols: dict[int, str], merges: dict[tuple[int, int], int]):
        self.size = max(symbols) + 1
        self.lengths = np.array(
            [len(symbols.get(token, "")) for token in range(self.size)], np.int32
        )
        self.merged = {
            left * self.size + right: token for (left, right), token in merges.items()
        }
        self.halves = {token: pair for pair, token in merges.items()}

        # A token is unreachable if its own bytes encode to a different sequence.
        reachable = {
            token for token, token_text in symbols.items() if len(token_text) == 1
        }
        for (left, right), token in merges.items():
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right, token)
            ):
                reachable.add(token)
        self.matcher = TokenMatcher({symbols[token]: token for token in reachable})

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece as a binary value of ``ID_TYPE`` ids. An empty piece produces no ids."""
        data, offsets = get_bytes_and_offsets(pieces)
        starts, stops = (
            bounds[np.diff(offsets) > 0] for bounds in (offsets[:-1], offsets[1:])
        )
        symbols = data.astype(np.int16)
        symbols[stops - 1] += WORD_END_OFFSET
        selected = self._choose(self.matcher.longest_tokens(symbols), starts, stops)
        return to_binary_array(
            selected[selected >= 0].astype(ID_TYPE),
            lengths_to_offsets(selected >= 0)[offsets],
        )

    def _choose(
        self, longest_matches: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the selected token ending at each position, or -1.

        The search is vectorised across pieces and falls back to ``_walk`` once only a few remain.
        """
        selected = np.full(len(longest_matches), -1, np.int32)
        failed = np.zeros(len(longest_matches), bool)
        positions, tokens = starts, longest_matches[starts]
        while len(positions) >= _MIN_VECTORIZED_LANES:
            end_positions = positions + self.lengths[tokens] - 1
            is_valid = ~failed[end_positions]
            to_check = np.flatnonzero(is_valid & (positions > starts))
            is_valid[to_check] = self._are_compatible(
                selected[positions[to_check] - 1], tokens[to_check]
            )
            selected[end_positions[is_valid]] = tokens[is_valid]
            positions = np.where(is_valid, end_positions + 1, positions)
            tokens = np.where(
                is_valid,
                longest_matches.take(positions, mode="clip"),
                self.matcher.shorter[tokens],
            )

            to_backtrack = np.flatnonzero(tokens < 0)
            prev_positions = positions[to_backtrack] - 1
            tokens[to_backtrack], selected[prev_positions], failed[prev_positions] = (
                selected[prev_positions],
                -1,
                True,
            )
            positions[to_backtrack] -= self.lengths[tokens[to_backtrack]]
            active = np.flatnonzero(positions < stops)
            starts, stops, positions, tokens = (
                column[active] for column in (starts, stops, positions, tokens)
            )
        for start, stop in zip(starts, stops):
            path = self._walk(longest_matches[start:stop].tolist())
            selected[start:stop] = -1
            selected[start + np.cumsum(self.lengths[path]) - 1] = path
        return selected

    def _walk(self, longest_matches: list[int]) -> list[int]:
        """Run the scalar backtracking search on a single piece of any length."""
        get_length = self.lengths.item
        get_prefix_token = self.matcher.shorter.item
        position = 0
        token = longest_matches[0]
        path = []
        failed = set()
        while True:
            if position + get_length(token) not in failed and (
                not path or self._stay_apart(path[-1], token, self.size)
            ):
                path.append(token)
                position += get_length(token)
                if position == len(longest_matches):
                    return path
                token = longest_matches[position]
            elif (token := get_prefix_token(token)) < 0:
                failed.add(position)
                token = path.pop()
                position -= get_length(token)

    @cached_property
    def _compatibility(self) -> np.ndarray:
        """Pair compatibility cache, populated lazily by tasks. Each slot stores ``2 * pair_key + is_compatible``."""
        return np.full(_TABLE_SLOTS, -1, np.int64)

    def _are_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * self.size + right
        entries = self._compatibility[pair_keys % _TABLE_SLOTS]
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        codes, new_keys = pd.factorize(pair_keys[cache_misses])
        is_compatible = (
            self._stay_apart(*divmod(key, self.size), self.size)
            for key in new_keys.tolist()
        )
        new_entries = 2 * new_keys + np.fromiter(is_compatible, bool, len(new_keys))
        self._compatibility[new_keys % _TABLE_SLOTS], entries[cache_misses] = (
            new_entries,
            new_entries[codes],
        )
        return entries & 1 == 1

    def _stay_apart(self, left: int, right: int, before: int) -> bool:
        """Check that both tokens form without a merge of rank below ``before`` crossing their boundary.

        Merges are undone in reverse rank order; on a tie, the right-hand merge counts as the later one.
        """
        while self.merged.get(left * self.size + right, before) >= before:
            if left > right and left in self.halves:
                before, left = left, self.halves[left][1]
            elif right in self.halves:
                before, right = right + 1, self.halves[right][0]
            else:
                return True
        return False
