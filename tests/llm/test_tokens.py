"""Test token counting, encoding and decoding against the `tokenizers` library."""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from scorebook.llm import bpe, queries
from scorebook.llm.pretokens import PreTokenizer
from scorebook.llm.token_counts import count_tokens
from tests.llm.support import corpus, create_df, generate_words
from tests.support.compare import assert_rows_equal, read_table_rows

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "It's we'LL THEY'RE ''s 'twas o'clock 12,345.6",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext| </w> x</w>",
    "Café CAFÉ J̌ İstanbul ΟΔΟΣ ǅ ß ẞ ́alone",
    "no break wide\u0085next​zero \x1c\x1f \x00 nul\x00 ﻿",
    "日本語のテキスト 한국어 한 👩‍👩‍👧 ½ ² ٣",
    "a" * 20_001,
    "ab" * 5_000 + "!" * 999,
    " ".join(generate_words(random.Random(1), 30_000)),
]
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, EDGE_CASE_TEXTS[3]),
    (3, "another text"),
    (None, "no id"),
]


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def get_reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("name", "broadcast"), [(FILES[0], 0), (FILES[0], 300), (FILES[1], 1 << 18)]
)
def test_edge_case_token_counts_match_reference_for_any_broadcast_size(
    spark, name, broadcast
):
    tokenizer = library(name)
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(get_reference_token_ids(tokenizer, text)),
        )
        for doc_id, text in ROWS
    ]
    assert_rows_equal(count_tokens(corpus(spark, ROWS), name, broadcast), expected)


@pytest.mark.parametrize("name", FILES)
def test_edge_case_encoding_and_decoding_match_reference(spark, name):
    tokenizer = library(name)
    expected = [
        (doc_id, get_reference_token_ids(tokenizer, text)) for doc_id, text in ROWS
    ]
    encoded_df = bpe.encode(corpus(spark, ROWS), name)
    assert_rows_equal(encoded_df, [(doc_id, len(ids), ids) for doc_id, ids in expected])
    expected_decoded = [
        (doc_id, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    ]
    assert_rows_equal(bpe.decode(encoded_df, name), expected_decoded)


def test_decoding_skips_null_and_unknown_ids(spark):
    encoded_df = create_df(
        spark,
        [(1, None), (2, []), (3, [320, None, 10**6, -1, 49407])],
        "doc_id bigint, ids array<int>",
    )
    assert_rows_equal(
        bpe.decode(encoded_df, FILES[0]), [(1, ""), (2, ""), (3, "a</w> <|endoftext|>")]
    )


def test_queries_match_reference_on_sample_documents(spark, sample_dir):
    tokenizer = library(FILES[0])
    counts = []
    digests = []
    for row in read_table_rows(sample_dir, "documents"):
        ids = get_reference_token_ids(tokenizer, row["text"])
        counts.append(
            (row["doc_id"], len(row["text"].encode()), len(ids), len(ids) > 2048)
        )
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        digests.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows_equal(queries.token_counts(spark, sample_dir), counts)
    assert_rows_equal(queries.bpe_round_trip(spark, sample_dir), digests)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "日本")]])
def test_handles_empty_null_and_non_latin_blocks(spark, rows):
    expected_counts = [
        (doc_id, len(get_reference_token_ids(library(FILES[0]), text)))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        count_tokens(corpus(spark, rows), FILES[0]).drop("n_bytes"), expected_counts
    )
    assert_rows_equal(
        bpe.round_trip(corpus(spark, rows), FILES[0]).select("doc_id", "n_tokens"),
        expected_counts,
    )


def test_pre_tokenizer_matches_reference_for_every_latin_character():
    tokenizer = library(FILES[0])
    texts = [
        f"{char} a{char}B 1{char}. '{char}{char}s" for char in map(chr, range(0x320))
    ]
    actual = PreTokenizer(tokenizer.to_str()).split(pa.array(texts))
    for index, text in enumerate(texts):
        pretokens = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(text)
        )
        assert actual.vocabulary.take(actual.codes[index]).to_pylist() == [
            pretoken for pretoken, _ in pretokens
        ]


@pytest.mark.parametrize("seed", range(30))
def test_prefix_encoder_matches_reference_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) <= 6:
            tokens.append(left + right)
            merges.append((left, right))
    vocab = {token: token_id for token_id, token in enumerate(tokens)}
    encoder = bpe.PrefixEncoder({"vocab": vocab, "merges": merges})
    reference_bpe = models.BPE(vocab, merges)
    for text in map("".join, itertools.product("ab", repeat=9)):
        assert encoder.encode(text) == [
            token.id for token in reference_bpe.tokenize(text)
        ]


def test_rejects_tokenizer_with_dropout(spark, tmp_path: Path):
    spec = json.loads(library(FILES[0]).to_str())
    spec["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(corpus(spark, []), str(tmp_path / "random.json"))
