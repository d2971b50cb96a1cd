"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily split into the longest phrases that occur in a language's sample, using the
sample's suffix automaton. Each phrase costs the bits needed to encode its position in the sample, so
the phrase count estimates the cross-entropy. The language with the lowest cross-entropy is predicted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchdesk.llm.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    lengths_to_parent_indices,
    ranges,
)
from matchdesk.llm.texts import Columns, annotate_rows

UNDETERMINED = "und"

# Texts are split into lanes of this many bytes, and parsing is vectorized across lanes. Phrases cannot span lanes.
LANE_BYTES = 256

# Pads the last lane of each text; this byte never occurs in UTF-8.
_PADDING = 0xFF
_SPACE = ord(" ")
_LETTER_OR_SPACE_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8
)


class PhraseParser(NamedTuple):
    """A sample's suffix automaton as a dense transition table, where a missing transition starts a new phrase.

    ``symbols`` maps each byte to its column in ``moves``. The first ``openers`` states are entered
    if and only if the current byte starts a phrase.
    """

    symbols: np.ndarray
    moves: np.ndarray
    openers: int
    phrase_bits: float

    @classmethod
    def of(cls, sample: np.ndarray) -> PhraseParser:
        alphabet, encoded = np.unique(sample, return_inverse=True)
        unknown_symbol = len(alphabet)
        padding_symbol = len(alphabet) + 1
        symbols = np.full(256, unknown_symbol, np.uint8)
        symbols[alphabet], symbols[_PADDING] = np.arange(unknown_symbol), padding_symbol
        states = _build_suffix_automaton(encoded.tolist())
        # For each symbol s, state s represents a new phrase that starts with s.
        phrase_start_states = [
            states[states[0][symbol]] for symbol in range(unknown_symbol)
        ] + [{}, {}]
        num_states = len(phrase_start_states) + len(states)
        transition_table = np.tile(
            np.arange(len(phrase_start_states), dtype=np.min_scalar_type(num_states)),
            (num_states, 1),
        )
        for state, transitions in enumerate(phrase_start_states + states):
            for symbol, target in transitions.items():
                transition_table[state, symbol] = len(phrase_start_states) + target
        return cls(
            symbols, transition_table, padding_symbol, float(np.log2(len(sample) + 256))
        )

    def phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a byte matrix."""
        flat_transitions = self.moves.ravel()
        num_symbols = np.intp(self.moves.shape[1])
        states = np.full(lanes.shape[1], self.openers)
        phrase_counts = np.zeros(lanes.shape[1], np.int16)
        for current_bytes in lanes:
            states = flat_transitions.take(
                states * num_symbols + self.symbols.take(current_bytes)
            )
            phrase_counts += states < self.openers
        return phrase_counts


def _build_suffix_automaton(sample: Sequence[int]) -> list[dict[int, int]]:
    """Return the transitions of the suffix automaton, whose paths from state 0 are the substrings of ``sample``."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


def _normalize_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and collapse each run of ASCII non-letters to one space. Return the bytes and per-text lengths."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts.fill_null("")))
    data = _LETTER_OR_SPACE_TABLE.take(data)
    keep_mask = data != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[offsets < len(data)]] = True
    keep_indices = np.flatnonzero(keep_mask)
    return data.take(keep_indices), np.diff(np.searchsorted(keep_indices, offsets))


def train_language_parsers(
    labeled_df: DataFrame,
    max_excerpts: int = 200,
    excerpt_chars: int = 200,
    max_languages: int = 64,
) -> dict[str, PhraseParser]:
    """Train one parser per ``lang``, ignoring rows with a null ``lang`` or no letters in ``text``.

    Each language's sample is limited to ``excerpt_chars`` characters from each of at most
    ``max_excerpts`` documents, with documents and offsets chosen by hash. A parser then takes about
    5 MB for an alphabetic script. Raises ``ValueError`` if there are more than ``max_languages``
    labels, because every task holds all parsers in memory.
    """
    valid_df = labeled_df.select("doc_id", "lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    excerpts_df = valid_df.selectExpr(
        "lang",
        "xxhash64(doc_id, text) AS draw",
        f"1 + int(pmod(draw, greatest(length(text) - {excerpt_chars}, 0) + 1)) AS start",
        f"substr(text, start, {excerpt_chars}) AS excerpt",
    )
    samples = (
        excerpts_df.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("lang").orderBy("draw", "excerpt")),
        )
        .filter(F.col("rank") <= max_excerpts)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_set("excerpt")))
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(samples) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; raise max_languages if that is intended."
        )
    return {
        lang: PhraseParser.of(_normalize_to_bytes(pa.array([" ".join(texts)]))[0])
        for lang, texts in samples
    }


def identify_languages(
    docs: DataFrame,
    parsers: Mapping[str, PhraseParser],
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Predict the language of each row's full ``text``.

    Returns the ``keep`` columns followed by ``lang_pred``, ``score`` and ``bits_per_byte``. ``score``
    ranges from 0 to 1 and is the relative reduction in bits compared with the second-best language,
    or 1 if there is only one language. Ties are broken by language name. Null texts and texts without
    letters are labeled ``und`` with score 0, as are all texts if ``parsers`` is empty.
    """
    languages = sorted(parsers)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        cross_entropies = _bits_per_byte(
            batch["text"], [parsers[lang] for lang in languages]
        )
        has_letter = (
            pc.match_substring_regex(batch["text"], r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_identifiable = has_letter & bool(languages)
        cross_entropies = np.vstack([cross_entropies, np.full((2, len(batch)), np.inf)])
        best, second_best = np.sort(cross_entropies, axis=0)[:2]
        return {
            "lang_pred": pa.array([*languages, UNDETERMINED]).take(
                np.where(
                    is_identifiable, cross_entropies.argmin(axis=0), len(languages)
                )
            ),
            "score": 1
            - np.divide(
                best, second_best, out=np.ones(len(batch)), where=is_identifiable
            ),
            "bits_per_byte": pa.array(best, mask=~is_identifiable),
        }

    return annotate_rows(
        docs,
        predict_batch,
        "lang_pred string, score double, bits_per_byte double",
        keep,
    )


def _bits_per_byte(texts: pa.Array, parsers: Sequence[PhraseParser]) -> np.ndarray:
    """Estimate the cross-entropy of each text (columns) under each parser (rows)."""
    data, lengths = _normalize_to_bytes(texts)
    lane_counts = -(-lengths // LANE_BYTES)
    lanes = np.full(lane_counts.sum() * LANE_BYTES, _PADDING, np.uint8)
    lanes[ranges(lengths_to_offsets(lane_counts)[:-1] * LANE_BYTES, lengths)] = data
    lanes, text_indices = np.ascontiguousarray(
        lanes.reshape(-1, LANE_BYTES).T
    ), lengths_to_parent_indices(lane_counts)
    bits = [
        parser.phrase_bits
        * np.bincount(text_indices, parser.phrases(lanes), len(texts))
        for parser in parsers
    ]
    return np.reshape(bits, (len(parsers), len(texts))) / np.maximum(lengths, 1)
