"""Exact BPE encoding by dynamic programming over prefixes, and decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding the pair alone yields the same two tokens (Berglund and van der Merwe,
"Formalizing BPE tokenization", 2023). Each prefix of a pre-token therefore has exactly one possible
last token, which can be derived from those of shorter prefixes in time linear in the text length.
"""

from __future__ import annotations

import json
import math
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from scorebook.llm.blocks import SMALL_BLOCK_BYTES, RaggedArray, map_blocks
from scorebook.llm.corpus import select_texts
from scorebook.llm.pretokens import SPECIAL_MARK, pre_tokenizer, broadcast_tokenizer
from scorebook.llm.workspace import distribute_package

# Per-worker cache limits for pair compatibility checks and encoded pre-tokens. Long pre-tokens are not cached.
MAX_CACHE_ENTRIES = 1 << 17
MAX_CACHED_LENGTH = 32

# A word-final byte gets its own symbol by shifting its code point beyond the byte alphabet.
_WORD_END_SHIFT = 0x200

_ENCODED_SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>"


def encode(documents_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode each row as (doc_id, n_tokens, ids), matching the `tokenizers` library without added special tokens.

    Special token strings in a text map to their ids. Null or empty text yields no ids. Rows are encoded
    independently with no shuffle, so duplicate rows and null document ids need no special handling.
    Long texts are not truncated, other columns are ignored, and empty input yields empty output.
    """
    tokenizer = broadcast_tokenizer(documents_df.sparkSession, tokenizer_file)
    return map_blocks(
        select_texts(documents_df),
        partial(_encode_block, tokenizer),
        _ENCODED_SCHEMA,
        SMALL_BLOCK_BYTES,
    )


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode (doc_id, ids) to (doc_id, text), keeping special tokens and skipping null or unknown ids."""
    distribute_package(encoded_df.sparkSession)
    tokenizer = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_file)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return _get_codec(tokenizer.value).decode(RaggedArray.from_arrow(ids))

    return encoded_df.select(
        "doc_id",
        decode_ids(expr("coalesce(array_compact(ids), array())")).alias("text"),
    )


def round_trip(documents_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return the `encode` columns plus `packed` (ids as little-endian 32-bit integers) and `decoded` text in one pass."""
    tokenizer = broadcast_tokenizer(documents_df.sparkSession, tokenizer_file)
    schema = f"{_ENCODED_SCHEMA}, packed binary, decoded string"
    return map_blocks(
        select_texts(documents_df),
        partial(_round_trip_block, tokenizer),
        schema,
        SMALL_BLOCK_BYTES,
    )


class PrefixEncoder:
    """Encodes individual pre-tokens with the BPE model from a `tokenizers` file."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merge_rank = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        # The (rank, left id, right id) of the merge that produces each token, indexed by token id.
        self._origin = [(-1, None, None)] * (max(vocab.values()) + 1)
        self._compatible = lru_cache(MAX_CACHE_ENTRIES)(self._stay_apart)

        symbols_by_id = {vocab[char]: char for char in vocab if len(char) == 1}
        symbols_by_id |= {
            vocab[char + self._word_end]: self._symbols(char)
            for char in symbols_by_id.values()
        }
        for rank, (left, right) in enumerate(merges):
            token_id, left_id, right_id = vocab[left + right], vocab[left], vocab[right]
            if self._origin[token_id][0] >= 0:
                raise ValueError(f"two merges make the token {left + right!r}")
            self._origin[token_id] = (rank, left_id, right_id)
            # A token is unreachable if an earlier merge would cross the boundary between its halves.
            if (
                left_id in symbols_by_id
                and right_id in symbols_by_id
                and self._stay_apart(left_id, right_id, rank)
            ):
                symbols_by_id[token_id] = (
                    symbols_by_id[left_id] + symbols_by_id[right_id]
                )

        self._length = {
            token_id: len(symbols) for token_id, symbols in symbols_by_id.items()
        }
        self._automaton = ahocorasick.Automaton()
        for token_id, symbols in symbols_by_id.items():
            self._automaton.add_word(symbols, (token_id, len(symbols)))
        self._automaton.make_automaton()

    def encode(self, pretoken: str) -> list[int]:
        """Encode a pre-token, choosing at each end position the Aho-Corasick match compatible with the previous token."""
        last_token_ids = [None] * len(pretoken)
        is_compatible = self._compatible
        for end, (token_id, length) in self._automaton.iter(self._symbols(pretoken)):
            if last_token_ids[end] is None and (
                length > end or is_compatible(last_token_ids[end - length], token_id)
            ):
                last_token_ids[end] = token_id
        ids, end = [], len(pretoken) - 1
        while end >= 0:
            ids.append(last_token_ids[end])
            end -= self._length[last_token_ids[end]]
        return ids[::-1]

    def _symbols(self, pretoken: str) -> str:
        return (
            pretoken[:-1] + chr(ord(pretoken[-1]) + _WORD_END_SHIFT)
            if self._word_end and pretoken
            else pretoken
        )

    def _stay_apart(
        self, left_id: int, right_id: int, rank_limit: float = math.inf
    ) -> bool:
        """Return True if no merge ranked before `rank_limit` would cross the boundary between two tokens.

        Undoes their merges from latest to earliest. Each pair at the boundary exists only until the
        merge just undone, and merges of equal rank apply left to right.
        """
        while self._merge_rank.get((left_id, right_id), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._origin[left_id]
            right_rank, right_head, _ = self._origin[right_id]
            if left_rank > right_rank:
                rank_limit, left_id = left_rank, left_tail
            elif right_rank >= 0:
                rank_limit, right_id = right_rank + 1, right_head
            else:
                return True
        return False


class _Codec:
    """Encodes and decodes blocks of texts. Each distinct pre-token in a block is encoded at most once."""

    def __init__(self, definition: str):
        self._splitter = pre_tokenizer(definition)
        self._model = PrefixEncoder(json.loads(definition)["model"])
        self._remembered_ids = lru_cache(MAX_CACHE_ENTRIES)(self._ids)
        hf_tokenizer = self._splitter.library
        self._tokens = pa.array(
            map(hf_tokenizer.id_to_token, range(hf_tokenizer.get_vocab_size())),
            pa.string(),
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        pretokens = self._splitter.split(texts)
        encodings = [
            (
                self._remembered_ids(pretoken)
                if len(pretoken) <= MAX_CACHED_LENGTH
                else self._ids(pretoken)
            )
            for pretoken in pretokens.vocabulary.to_numpy(zero_copy_only=False)
        ]
        return pretokens.codes.expand(RaggedArray.from_python(encodings))

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode ids to text. If the file defines no decoder, join tokens with spaces as `tokenizers` does."""
        ids = ids.where((ids.values >= 0) & (ids.values < len(self._tokens)))
        tokens = ids.to_arrow(self._tokens.take(ids.values))
        decoder = self._splitter.library.decoder
        if decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array((decoder.decode(row.as_py()) for row in tokens), pa.string())

    def _ids(self, pretoken: str) -> tuple[int, ...]:
        return (
            (int(pretoken[1:]),)
            if pretoken.startswith(SPECIAL_MARK)
            else tuple(self._model.encode(pretoken))
        )


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> _Codec:
    return _Codec(definition)


def _encode_block(tokenizer: Broadcast, block: pa.RecordBatch) -> dict:
    ids = _get_codec(tokenizer.value).encode(block["text"])
    return {"doc_id": block["doc_id"], "n_tokens": ids.lengths, "ids": ids.to_arrow()}


def _round_trip_block(tokenizer: Broadcast, block: pa.RecordBatch) -> dict:
    encoded = _encode_block(tokenizer, block)
    ids = RaggedArray.from_arrow(encoded["ids"])
    buffers = [
        None,
        pa.py_buffer((4 * ids.offsets).astype(np.int32)),
        pa.py_buffer(ids.values.astype("<u4")),
    ]
    packed = pa.Array.from_buffers(pa.binary(), len(block), buffers)
    return encoded | {
        "packed": packed,
        "decoded": _get_codec(tokenizer.value).decode(ids),
    }
