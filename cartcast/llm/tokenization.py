"""Encode texts as token ids with the ``tokenizers`` library."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from cartcast.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    run_start_mask,
    split,
    to_binary,
)
from cartcast.llm.tasks import Columns, with_computed_columns
from cartcast.llm.word_cache import ENCODING_SLICE_BYTES, WordCache

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Tokenizer definitions are broadcast, so their size is capped.
MAX_DEFINITION_BYTES = 64 * 2**20

# Uncached pieces are passed to the tokenizer in chunks of about this size.
_BYTES_PER_CALL = 2**12

# An added token that cannot occur inside a piece, because texts are split between its two characters.
_SEPARATOR = "\x01\t"

# A space followed by Latin-1 letters, in UTF-8. Lowercasing and Unicode composition both preserve
# their byte length.
_PLAIN_WORD = r"^ (?:[A-Za-z]|\xc3[\x80-\xbf])+$"

# The character that represents a space in byte-level vocabularies.
_SPACE = "\u0120"

# Sample text used to detect whether a tokenizer's tokens span word boundaries.
_PROBE_TEXT = "One of the 12 words, e.g. this.\n\nIt's  so,\r\n\tisn't it? \n é  www.example.com;\n}\n  "


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's JSON definition. It is broadcast, so executors do not need the file."""

    definition: str

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> "TokenizerFile":
        """Read the file ``name`` from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)
        if path.stat().st_size > MAX_DEFINITION_BYTES:
            raise ValueError(f"{path} is larger than {MAX_DEFINITION_BYTES} bytes")
        return cls(path.read_text(encoding="utf-8"))

    def load(self) -> Tokenizer:
        """Build the tokenizer, disabling any truncation or padding set in its definition."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def id_count(self) -> int:
        """The highest token id plus one."""
        return max(self.load().get_vocab().values()) + 1


def with_token_ids(
    docs: DataFrame, tokenizer: TokenizerFile, end_id: int, id_bytes: int = 4
) -> DataFrame:
    """Add ``n_tokens`` and ``ids``: the full text's token ids followed by ``end_id``, packed into
    a binary column as little-endian unsigned integers of ``id_bytes`` bytes each.

    The ids match the library's output with ``add_special_tokens=False``. A null or empty text
    yields only the end id. Existing columns with the same names are replaced.
    """
    if end_id < 0 or max(tokenizer.id_count - 1, end_id) >= 256**id_bytes:
        raise ValueError(f"The ids do not fit unsigned integers of {id_bytes} bytes")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> Columns:
        ids, bounds = _get_encoder(tokenizer_bc.value)(texts)
        terminated_ids = np.insert(
            ids.astype(f"<u{id_bytes}", copy=False), bounds[1:], end_id
        )
        lengths = np.diff(bounds) + 1
        return lengths, to_binary(terminated_ids, lengths_to_bounds(lengths))

    return with_computed_columns(
        docs, "text", encode, "n_tokens long, ids binary", ENCODING_SLICE_BYTES
    )


@lru_cache(maxsize=1)
def _get_encoder(
    file: TokenizerFile,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return the encoder, cached per worker.

    Falls back to encoding full texts if tokenization depends on context across word boundaries.
    """
    tokenizer = file.load()
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = pa.array([" a ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])])
    expected, _ = _encode_full_texts(tokenizer, probe)
    tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
    encode_by_word = WordCache(
        partial(_encode_pieces, tokenizer, _token_byte_lengths(tokenizer))
    ).encode
    if np.array_equal(encode_by_word(probe)[0], expected):
        return encode_by_word
    return partial(_encode_full_texts, file.load())


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        _encode_text(tokenizer, text.tobytes()) for text in split(*from_binary(texts))
    ]
    return np.concatenate(ids), lengths_to_bounds(
        np.array([len(text_ids) for text_ids in ids])
    )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the number of non-space bytes in each token of a byte-level vocabulary, by id."""
    vocabulary = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    widths = [
        len(token.removesuffix(suffix).replace(_SPACE, "")) for token in vocabulary
    ]
    return np.bincount(list(vocabulary.values()), widths).astype(np.int64)


def _encode_pieces(
    tokenizer: Tokenizer, widths: np.ndarray, pieces: pa.Array
) -> pa.Array:
    is_plain = pc.match_substring_regex(pieces, _PLAIN_WORD).to_numpy(
        zero_copy_only=False
    )
    plain_ids = _encode_concatenated(tokenizer, widths, pieces.filter(is_plain))
    other_ids = _encode_with_separators(tokenizer, pieces.filter(~is_plain))
    indices = (
        np.where(is_plain, is_plain.cumsum(), len(plain_ids) + (~is_plain).cumsum()) - 1
    )
    return pa.concat_arrays([plain_ids, other_ids]).take(indices)


def _encode_concatenated(
    tokenizer: Tokenizer, widths: np.ndarray, words: pa.Array
) -> pa.Array:
    """Encode plain words without separators, recovering word boundaries from token byte lengths.

    Falls back to separators if a word boundary does not align with a token boundary.
    """
    data, bounds = from_binary(words)
    ids = _encode_in_chunks(tokenizer, data, bounds)
    token_offsets = lengths_to_bounds(widths[ids])
    word_offsets = bounds - np.arange(len(bounds))
    id_bounds = token_offsets.searchsorted(word_offsets)
    if id_bounds[-1] == len(ids) and np.array_equal(
        token_offsets[id_bounds], word_offsets
    ):
        return to_binary(ids, id_bounds)
    return _encode_with_separators(tokenizer, words)


def _encode_with_separators(tokenizer: Tokenizer, pieces: pa.Array) -> pa.Array:
    delimited = pc.binary_join_element_wise(
        pieces.cast(pa.binary()), b"", _SEPARATOR.encode()
    )
    ids = _encode_in_chunks(tokenizer, *from_binary(delimited))
    is_separator = ids == tokenizer.token_to_id(_SEPARATOR)
    return to_binary(
        ids[~is_separator],
        lengths_to_bounds(np.diff(np.flatnonzero(is_separator), prepend=-1) - 1),
    )


def _encode_in_chunks(
    tokenizer: Tokenizer, data: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    chunk_bounds = np.append(
        bounds[run_start_mask(bounds // _BYTES_PER_CALL)], len(data)
    )
    return np.concatenate(
        [_encode_text(tokenizer, text.tobytes()) for text in split(data, chunk_bounds)]
    )


def _encode_text(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    decoded = text.decode(errors="replace")
    return np.array(
        tokenizer.encode_batch_fast([decoded], add_special_tokens=False)[0].ids, "<u4"
    )
