"""Tests that trie-based BPE and word-cache encoding match the tokenizers library."""

import itertools
import random
from array import array

import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import WhitespaceSplit

from cartcast.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from cartcast.llm.tokenization import TokenizerFile, with_token_ids
from cartcast.llm.trie_bpe import (
    MergeTable,
    with_bpe_ids,
    with_decoded_text,
    with_round_trip,
)
from cartcast.llm.word_cache import WordCache
from tests.builders import collect_by_key, make_df, collect_rows
from tests.llm.corpus import (
    ALPHABETS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"aAsd1.,'!<|-\x01\x1c\x85\u00a0\u2003\u3000\u200b\u0301éΣİ日🙂",
    *[" ", "  ", "\n", "\t", "\r\n"] * 3,
    *("the", "ing", "'ll", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "2024"),
]


def make_edge_case_texts():
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(3_000)
    ]
    latin_text = "".join(
        f" {chr(code_point)} A{chr(code_point)}z" for code_point in range(0xA0, 0x180)
    )
    return [
        *EDGE_CASE_TEXTS,
        latin_text,
        *(prose(lang, 300, 1) for lang in ALPHABETS),
        *random_texts,
    ]


def reference_token_ids(tokenizer, texts):
    encodings = tokenizer.load().encode_batch(
        [x or "" for x in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def reference_bpe_merge(word, merges):
    tokens = list(word)
    while candidates := set(merges).intersection(
        pairs := list(itertools.pairwise(tokens))
    ):
        index = pairs.index(min(candidates, key=merges.index))
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(8))
def test_trie_matches_reference_bpe_for_all_short_words(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) <= 6:
            merges.append((left, right))
            tokens.append(left + right)
    words = [
        "".join(x)
        for size in range(1, 10)
        for x in itertools.product("ab", repeat=size)
    ]
    encoded = MergeTable({token: n for n, token in enumerate(tokens)}, merges).encode(
        words
    )
    for word in words:
        assert [tokens[n] for n in array("I", encoded[word])] == reference_bpe_merge(
            word, merges
        )


def encode_then_decode(docs, tokenizer):
    return with_decoded_text(with_bpe_ids(docs, tokenizer), tokenizer)


@pytest.mark.parametrize("round_trip", [encode_then_decode, with_round_trip])
def test_encoding_matches_reference_tokenizer_and_round_trips(spark, round_trip):
    tokenizer = TokenizerFile.read(BYTE_TOKENIZER)
    texts = make_edge_case_texts()
    docs = with_conflicting_columns(documents(spark, texts), "ids decoded computed")
    expected = zip(
        reference_token_ids(tokenizer, texts), (text or "" for text in texts)
    )
    actual = collect_by_key(round_trip(docs, tokenizer), "doc_id", "ids", "decoded")
    assert actual == dict(enumerate(expected))
    assert round_trip(documents(spark, []), tokenizer).isEmpty()


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    tokenizer = TokenizerFile.read(BYTE_TOKENIZER)
    rng = random.Random(2)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(9)] for _ in range(300)
    ]
    df = make_df(
        spark, [(ids,) for ids in [*id_lists, None, [None, -1, 64]]], "ids array<int>"
    )
    expected = [
        *tokenizer.load().decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]
    assert [
        text for (text,) in collect_rows(with_decoded_text(df, tokenizer), "decoded")
    ] == expected


def test_trie_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        with_bpe_ids(documents(spark, []), TokenizerFile.read(WORD_TOKENIZER))


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    tokenizer = TokenizerFile.read(name)
    texts = make_edge_case_texts()
    actual = collect_by_key(
        with_token_ids(documents(spark, texts), tokenizer, end_id=1), "doc_id", "ids"
    )
    expected = {
        n: [*ids, 1] for n, ids in enumerate(reference_token_ids(tokenizer, texts))
    }
    assert {n: list(array("I", ids)) for n, ids in actual.items()} == expected


def test_word_cache_resets_when_full():
    def encode_code_points(words):
        utf32_words = [word.decode().encode("utf-32-le") for word in words.to_pylist()]
        return pa.array(utf32_words, pa.large_binary())

    cache = WordCache(encode_code_points, capacity=64)
    for text in (prose("south", 10 + 3 * n, n) for n in range(40)):
        assert cache.encode(pa.array([text]))[0].tolist() == list(map(ord, text))


def test_per_word_encoding_supports_word_level_tokenizer(spark):
    hf_tokenizer = Tokenizer(WordLevel({"?": 0, "a": 1, "été": 2}, unk_token="?"))
    hf_tokenizer.pre_tokenizer = WhitespaceSplit()
    docs = documents(spark, ["a été unknown a x"])
    ((ids,),) = collect_rows(
        with_token_ids(docs, TokenizerFile(hf_tokenizer.to_str()), end_id=9), "ids"
    )
    assert list(array("I", ids)) == [1, 2, 0, 1, 0, 9]
