"""Trie-based byte-level BPE that encodes each shared word prefix only once.

This relies on two properties of BPE (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). First, dropping the last token of an encoding gives the encoding of the remaining prefix.
Second, a token sequence is a valid encoding if and only if every adjacent pair re-encodes to that
same pair. A prefix is therefore fully described by its last token: the unique token that ends at
that position and can follow the last token of the text before it.

Each task inserts its distinct words into a trie and traverses it depth-first, tracking the last
token of each prefix on the current path. Documents are never shuffled.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from cartcast.llm.arrays import lengths_to_bounds, from_binary, split, to_lists
from cartcast.llm.tasks import Columns, iter_slices, with_computed_columns
from cartcast.llm.tokenization import TokenizerFile
from cartcast.llm.word_cache import ENCODING_SLICE_BYTES, WordCache

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + n): byte
    for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}

# Size of each per-worker LRU cache: one for automaton transitions, one for token pair checks.
_MAX_CACHE_ENTRIES = 2**17

# Uncached words are sorted and split into chunks of this size, which bounds each trie's memory.
_TRIE_BYTES = 2**12

_IDS = "ids array<int>"
_DECODED = "decoded string"
_WORD_END = ""
_NO_MERGE_RANK = float("inf")


def with_bpe_ids(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add ``ids``, an array of the full text's token ids, matching the ``tokenizers`` library.

    No special tokens are added, but any that appear literally in a text are encoded as their ids.
    A null or empty text yields an empty array. Encoding time is linear in word length, even for
    very long words. Rows are encoded independently, including duplicates. Empty input gives empty
    output, and an existing ``ids`` column is replaced. Raises ``ValueError`` for tokenizers other
    than plain byte-level BPE.
    """
    encode = _make_encode_fn(docs.sparkSession, tokenizer)
    return with_computed_columns(
        docs, "text", lambda texts: [encode(texts)], _IDS, ENCODING_SLICE_BYTES
    )


def with_decoded_text(df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add ``decoded``, the text decoded from the ``ids`` array, including special tokens.

    Null and unknown ids are skipped, and a null array yields an empty string. Invalid UTF-8 is
    replaced with U+FFFD. An existing ``decoded`` column is replaced.
    """
    decode = _make_decode_fn(df.sparkSession, tokenizer)
    return with_computed_columns(df, "ids", lambda ids: [decode(ids)], _DECODED)


def with_round_trip(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Apply ``with_bpe_ids`` then ``with_decoded_text`` in a single Python worker per task."""
    encode, decode = (
        factory(docs.sparkSession, tokenizer)
        for factory in (_make_encode_fn, _make_decode_fn)
    )

    def round_trip(texts: pa.Array) -> Columns:
        ids = encode(texts)
        return ids, decode(ids)

    return with_computed_columns(
        docs, "text", round_trip, f"{_IDS}, {_DECODED}", ENCODING_SLICE_BYTES
    )


class MergeTable:
    """A BPE vocabulary and its merge rules. Tokens and words are strings of byte-level characters."""

    def __init__(self, ids: dict[str, int], merges: Iterable[tuple[str, str]]) -> None:
        self._ids = ids
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._origins = {token: (-1, "", "") for token in _CHAR_TO_BYTE}
        for (left, right), rank in self._ranks.items():
            if (
                left in self._origins
                and right in self._origins
                and self._meet(left, right)
            ):
                self._origins[left + right] = (rank, left, right)
        self._beginnings = {
            token[:n] for token in self._origins for n in range(len(token) + 1)
        }
        self._step = lru_cache(_MAX_CACHE_ENTRIES)(self._advance)
        self._can_follow = lru_cache(_MAX_CACHE_ENTRIES)(self._stay_apart)

    def encode(self, words: Iterable[str]) -> dict[str, bytes]:
        """Map each word to its token ids, packed as 32-bit integers."""
        trie: dict = {}
        for word in words:
            node = trie
            for character in word:
                node = node.get(character) or node.setdefault(character, {})
            node[_WORD_END] = word

        step = self._step
        can_follow = self._can_follow
        encoded = {}
        last_tokens = [""]
        stack = [(character, child, 1, "") for character, child in trie.items()]
        while stack:
            character, node, depth, state = stack.pop()
            state, suffix_tokens = step(state, character)
            for token in suffix_tokens:
                if len(token) == depth or can_follow(
                    last_tokens[depth - len(token)], token
                ):
                    break
            last_tokens[depth:] = (token,)
            for character, child in node.items():
                if character == _WORD_END:
                    encoded[child] = self._read_back(last_tokens)
                else:
                    stack.append((character, child, depth + 1, state))
        return encoded

    def _read_back(self, last_tokens: list[str]) -> bytes:
        ids, depth = array("I"), len(last_tokens) - 1
        while depth:
            token = last_tokens[depth]
            ids.append(self._ids[token])
            depth -= len(token)
        ids.reverse()
        return ids.tobytes()

    def _advance(self, state: str, character: str) -> tuple[str, tuple[str, ...]]:
        """Consume one character and return the next state and the tokens ending here, longest first.

        The state is the longest suffix of the input that is a prefix of some token.
        """
        state += character
        while state not in self._beginnings:
            state = state[1:]
        return state, tuple(
            state[n:] for n in range(len(state)) if state[n:] in self._origins
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        return (left, right) not in self._ranks and self._meet(left, right)

    def _meet(self, left: str, right: str) -> bool:
        """Return whether two adjacent tokens are fully formed before any merge crosses their boundary.

        Their merges are undone in reverse order. Each pair exposed at the boundary must rank after
        the merge that consumed one of its tokens. Ties go to the leftmost merge.
        """
        while True:
            left_rank, _, left_edge = self._origins[left]
            right_rank, right_edge, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_edge, left_rank - 1
            elif right_rank >= 0:
                right, rank_limit = right_edge, right_rank
            else:
                return True
            if self._ranks.get((left, right), _NO_MERGE_RANK) <= rank_limit:
                return False


def _make_encode_fn(
    spark: SparkSession, tokenizer: TokenizerFile
) -> Callable[[pa.Array], pa.Array]:
    _check_supported(json.loads(tokenizer.definition))
    definition_bc = spark.sparkContext.broadcast(tokenizer.definition)

    def encode(texts: pa.Array) -> pa.Array:
        ids, bounds = _get_trie_encoder(definition_bc.value).encode(texts)
        return to_lists(ids.view(np.int32), bounds)

    return encode


def _make_decode_fn(
    spark: SparkSession, tokenizer: TokenizerFile
) -> Callable[[pa.Array], list[str]]:
    settings = json.loads(tokenizer.definition)
    _check_supported(settings)
    token_bytes_bc = spark.sparkContext.broadcast(_build_token_bytes(settings))

    def decode(id_lists: pa.Array) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes_bc.value)))
        data, token_bounds = from_binary(token_bytes_bc.value.take(valid_ids))
        bounds = token_bounds[
            lengths_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        return [text.tobytes().decode(errors="replace") for text in split(data, bounds)]

    return decode


@lru_cache(maxsize=1)
def _get_trie_encoder(definition: str) -> WordCache:
    """Return the encoder, cached per worker.

    The library is used only for pre-tokenization, so that word splits follow its Unicode tables.
    """
    settings = json.loads(definition)
    table = MergeTable(settings["model"]["vocab"], _parse_merges(settings))
    added_ids = {
        x["content"]: array("I", [x["id"]]).tobytes() for x in settings["added_tokens"]
    }
    added_pattern = "|".join(map(re.escape, sorted(added_ids, key=len, reverse=True)))
    split_on_added = re.compile(f"({added_pattern or '(?!)'})").split
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def split_piece(piece: bytes) -> list[str | bytes]:
        parts: list[str | bytes] = []
        for segment in split_on_added(piece.decode(errors="replace")):
            parts += (
                [added_ids[segment]]
                if segment in added_ids
                else [x for x, _ in pre_tokenize(segment)]
            )
        return parts

    def encode_uncached(pieces: pa.Array) -> pa.Array:
        order, encoded = pc.sort_indices(pieces), []
        for chunk in iter_slices(pieces.take(order), _TRIE_BYTES):
            split_pieces = [
                split_piece(piece) for piece in chunk.to_numpy(zero_copy_only=False)
            ]
            ids = table.encode(
                part
                for parts in split_pieces
                for part in parts
                if isinstance(part, str)
            )
            encoded += [b"".join(map(ids.get, parts, parts)) for parts in split_pieces]
        return pa.array(encoded, pa.large_binary()).take(pc.sort_indices(order))

    return WordCache(encode_uncached)


def _parse_merges(settings: dict) -> list[tuple[str, str]]:
    merges = settings["model"]["merges"]
    return [
        tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in merges
    ]


def _build_token_bytes(settings: dict) -> pa.Array:
    """Build a lookup array of each token's bytes, indexed by token id."""
    tokens = {token_id: token for token, token_id in settings["model"]["vocab"].items()}
    tokens |= {added["id"]: added["content"] for added in settings["added_tokens"]}
    bytes_by_id = {
        token_id: (
            bytes(map(_CHAR_TO_BYTE.get, token))
            if _CHAR_TO_BYTE.keys() >= set(token)
            else token.encode()
        )
        for token_id, token in tokens.items()
    }
    return pa.array(
        map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.large_binary()
    )


def _check_supported(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    added_tokens = settings["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model["type"] == "BPE"
        and settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and not any(
            x["single_word"] or x["lstrip"] or x["rstrip"] for x in added_tokens
        )
        and not any(re.search(r"[\s.,]", x["content"]) for x in added_tokens)
        and model["vocab"].keys() >= _CHAR_TO_BYTE.keys()
    )
    if not is_supported:
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
    known_tokens = set(_CHAR_TO_BYTE)
    for left, right in _parse_merges(settings):
        if left not in known_tokens or right not in known_tokens:
            raise ValueError(
                f"The merge of {left!r} and {right!r} comes before those of its parts"
            )
        known_tokens.add(left + right)
