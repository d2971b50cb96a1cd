"""Byte-pair encoding (BPE) and decoding that match the output of the ``tokenizers`` library.

A task encodes each distinct word once per slice using :mod:`matchdesk.llm.backtracking`, and decodes
through an offset table. Neither operation needs a shuffle.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from matchdesk.llm.arrays import to_binary_array, to_list_array, get_bytes_and_offsets
from matchdesk.llm.backtracking import (
    ID_TYPE,
    ALPHABET_SIZE,
    WORD_END_OFFSET,
    BacktrackingEncoder,
)
from matchdesk.llm.texts import (
    Columns,
    annotate_rows,
    release_freed_memory,
    split_words,
)

# Each distinct word is encoded once per slice, so larger slices reduce repeated work.
_SLICE_BYTES = 8 << 20

# Byte-level vocabularies map printable bytes to themselves, and all other bytes to code points from 256 upwards.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_CODE_POINT_TO_BYTE = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE), start=256)
)

# Fast path: a "plain" word is Latin-1 letters followed by punctuation, and splits into those pieces without a regex.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_PUNCTUATION = string.punctuation.replace("'", "")


def default_tokenizer_path() -> str:
    """Return the path of the end-of-word BPE tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordBpe:
    """Lowercasing, byte-level BPE tokenizer with an end-of-word suffix, loaded from a ``tokenizers`` file.

    The file's normaliser and pre-tokenizer split words into pieces; the library's merge implementation
    is never run. Other tokenizer types raise ``ValueError``.
    """

    def __init__(self, path: str | None = None):
        self._load(path or default_tokenizer_path())
        release_freed_memory()

    def _load(self, path: str) -> None:
        """Build the lookup tables. Parsing the file uses several times as much memory as the tables do."""
        tokenizer = Tokenizer.from_file(path)
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        suffix = model.get("end_of_word_suffix")
        vocab = model["vocab"]
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        if (
            model["type"] != "BPE"
            or not suffix
            or config["decoder"]
            or not self._splits_plain_words()
        ):
            raise ValueError(
                "Only lower-casing, byte-level BPE with word ends and no decoder is supported."
            )
        merges = {
            (vocab[left], vocab[right]): vocab[left + right]
            for left, right in model["merges"]
        }
        if list(merges.values()) != list(
            range(ALPHABET_SIZE, ALPHABET_SIZE + len(merges))
        ):
            raise ValueError(
                "The vocabulary must list all bytes, then one token per merge in order of rank."
            )
        self.specials = {
            added_token["content"]: added_token["id"]
            for added_token in config["added_tokens"]
        }
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, self.specials)) or '(?!)'})"
        )
        symbols = {
            token_id: _token_to_symbols(token, suffix)
            for token, token_id in vocab.items()
            if token not in self.specials
        }
        self.encoder = BacktrackingEncoder(symbols, merges)
        # Offset table for decoding: one buffer of all token strings, with a start offset per token id.
        self.spellings = pa.array(
            map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())), pa.string()
        )

    def _splits_plain_words(self) -> bool:
        if self.normalizer is None or self.splitter is None:
            return False
        expected = [_PLAIN_LETTERS.lower().encode(), _PLAIN_PUNCTUATION.encode(), b"a"]
        return (
            self._pieces(f"{_PLAIN_LETTERS}{_PLAIN_PUNCTUATION}{string.whitespace}a")
            == expected
        )

    def _pieces(self, text: str) -> list[bytes]:
        pre_tokens = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))
        return [
            piece.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
            for piece, _ in pre_tokens
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids. Tokens never span whitespace, so words are encoded independently."""
        words = split_words(texts)
        data, offsets = get_bytes_and_offsets(
            self._encode_words(words.vocabulary).take(words.codes)
        )
        return to_binary_array(data, offsets[words.bounds])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        letters = pc.utf8_lower(pc.ascii_rtrim(words, _PLAIN_PUNCTUATION))
        suffixes = pc.utf8_ltrim(words, _PLAIN_LETTERS)
        is_plain = pc.equal(pc.ascii_rtrim(suffixes, _PLAIN_PUNCTUATION), "")
        encoded_parts = [
            _map_distinct(pc.if_else(is_plain, letters, ""), self.encoder.encode),
            _map_distinct(pc.if_else(is_plain, suffixes, ""), self.encoder.encode),
            _map_distinct(pc.if_else(is_plain, "", words), self._encode_any_words),
        ]
        return pc.binary_join_element_wise(*encoded_parts, b"")

    def _encode_any_words(self, words: pa.Array) -> pa.Array:
        """Encode arbitrary words by splitting them into pieces to BPE-encode and special tokens with known ids."""
        parts, word_offsets = [], [0]
        for word in words.to_pylist():
            for segment in self.special_pattern.split(word):
                if segment in self.specials:
                    parts.append(
                        (
                            b"",
                            self.specials[segment].to_bytes(ID_TYPE.itemsize, "little"),
                        )
                    )
                else:
                    parts.extend((piece, b"") for piece in self._pieces(segment))
            word_offsets.append(len(parts))
        pieces, special_ids = (
            pa.array([part[index] for part in parts], pa.binary()) for index in (0, 1)
        )
        data, part_offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(
                _map_distinct(pieces, self.encoder.encode), special_ids, b""
            )
        )
        return to_binary_array(data, part_offsets[word_offsets])


def _token_to_symbols(token: str, suffix: str) -> str:
    symbols = token.removesuffix(suffix).translate(_CODE_POINT_TO_BYTE)
    return (
        symbols[:-1] + chr(ord(symbols[-1]) + WORD_END_OFFSET)
        if token.endswith(suffix)
        else symbols
    )


def _map_distinct(strings: pa.Array, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
    dict_array = strings.dictionary_encode()
    return func(dict_array.dictionary).cast(pa.binary()).take(dict_array.indices)


def encode_texts(
    docs: DataFrame, bpe: WordBpe, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the token ``ids`` of each full ``text``, packed as ``ID_TYPE`` binary.

    Null, empty or blank text produces no ids. Special tokens in the text map to their ids; none are added.
    """
    return annotate_rows(
        docs,
        lambda batch: {"ids": bpe.encode(batch["text"])},
        "ids binary",
        keep,
        ["text"],
        _SLICE_BYTES,
    )


def decode_ids(
    encoded_df: DataFrame, bpe: WordBpe, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the ``decoded`` text of each row's ``ids``. Null ids give an empty string."""
    id_to_token = bpe.spellings

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return {"decoded": _detokenize(batch["ids"], id_to_token)}

    return annotate_rows(encoded_df, decode_batch, "decoded string", keep, ["ids"])


def round_trip_texts(
    docs: DataFrame, bpe: WordBpe, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_ids` in one Python worker per task, returning both results."""

    def round_trip_batch(batch: pa.RecordBatch) -> Columns:
        ids = bpe.encode(batch["text"])
        return {"ids": ids, "decoded": _detokenize(ids, bpe.spellings)}

    return annotate_rows(
        docs,
        round_trip_batch,
        "ids binary, decoded string",
        keep,
        ["text"],
        _SLICE_BYTES,
    )


def _detokenize(ids: pa.Array, id_to_token: pa.Array) -> pa.Array:
    """Look up each id's token string in the offset table and join the tokens with spaces."""
    data, offsets = get_bytes_and_offsets(ids.fill_null(b""))
    return pc.binary_join(
        to_list_array(
            id_to_token.take(data.view(ID_TYPE)), offsets // ID_TYPE.itemsize
        ),
        " ",
    )
