"""Split texts into pre-tokens, the units within which a byte-level BPE model applies merges."""

from __future__ import annotations

import codecs
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from scorebook.llm.blocks import EncodedTexts
from scorebook.warehouse.folder import Folder

# Prefix that marks a pre-token as a special token. This character is not in the byte alphabet.
SPECIAL_MARK = "\0"

# Pipeline steps of a tokenizer that lowercases its input and drops all whitespace.
_WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Code points below the combining marks are always in NFC, and all Unicode versions agree on their classes and case.
_NON_LATIN_PATTERN = r"[^\x{0}-\x{24F}]"


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast the contents of a `tokenizers` JSON file. The broadcast size is independent of the corpus.

    `tokenizer_file` is a URI, a local path, or a file name relative to TOKENIZER_DIR.
    """
    if ":/" not in tokenizer_file:
        tokenizer_file = "file:" + os.path.abspath(
            os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file)
        )
    folder, _, name = tokenizer_file.rpartition("/")
    definition = Folder(spark, folder).read_text(name)
    _check_supported(json.loads(definition))
    return spark.sparkContext.broadcast(definition)


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    steps = spec["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or steps.get("pretokenizers", [steps])[-1].get("type") != "ByteLevel"
    ):
        raise ValueError("the tokenizer must be a byte-level BPE")
    if any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ):
        raise ValueError(
            "dropout, subword prefixes and ignore_merges are not supported"
        )
    if any(
        token[flag]
        for token in spec["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip", "normalized")
    ):
        raise ValueError("added tokens must be matched literally")


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable and not a space, otherwise the next unused one from U+0100."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte if chr(byte).isprintable() and byte != 32 else next(unused_code_points)
        )
        for byte in range(256)
    ]


class PreTokenizer:
    """Produces the same pre-tokens as the `tokenizers` library, encoded in the byte alphabet.

    If the tokenizer drops whitespace, each distinct word in a block is pre-tokenized only once.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.library = Tokenizer.from_str(definition)
        self._specials = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, self._specials)) or '(?!)'})"
        )
        self._by_word = (
            (spec["normalizer"] or {}).get("normalizers") == _WORD_NORMALISERS
            and spec["pre_tokenizer"].get("pretokenizers") == _WORD_SPLITTERS
            and all(special.split() == [special] for special in self._specials)
        )
        self._latin_pattern = regex.compile(f"\n|{_WORD_PATTERN}")
        self._spelling = "".join(
            chr(byte) if byte in b" \n" else char
            for byte, char in enumerate(_byte_alphabet())
        )

    def split(self, texts: pa.Array) -> EncodedTexts:
        if not self._by_word:
            return EncodedTexts.of(
                pa.array(map(self._cut, texts.to_pylist()), pa.large_string())
            )
        words = EncodedTexts.of(texts)
        needs_fallback = pc.match_substring_regex(words.vocabulary, _NON_LATIN_PATTERN)
        for special in self._specials:
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(words.vocabulary, special)
            )
        needs_fallback = needs_fallback.to_numpy(zero_copy_only=False)
        split_words = words.vocabulary.to_numpy(zero_copy_only=False, writable=True)
        split_words[needs_fallback] = np.array(
            [self._cut(word) for word in split_words[needs_fallback]], object
        )
        split_words[~needs_fallback] = np.array(
            self._cut_latin(split_words[~needs_fallback]), object
        )
        pretokens = EncodedTexts.of(pa.array(split_words, pa.large_string()))
        return EncodedTexts(pretokens.vocabulary, words.codes.expand(pretokens.codes))

    def _cut(self, text: str) -> str:
        """Return the space-separated pre-tokens of an arbitrary text."""
        normaliser = self.library.normalizer
        pretokens = []
        for i, part in enumerate(self._special_pattern.split(text)):
            if i % 2:
                pretokens.append(f"{SPECIAL_MARK}{self.library.token_to_id(part)}")
            elif part:
                normalised = normaliser.normalize_str(part) if normaliser else part
                pieces = self.library.pre_tokenizer.pre_tokenize_str(normalised)
                pretokens += [piece for piece, _ in pieces]
        return " ".join(pretokens)

    def _cut_latin(self, words: np.ndarray) -> list[str]:
        """Pre-tokenize a batch of Latin-script words in a single pass. This is the fast path for `_cut`."""
        joined_pretokens = " ".join(
            self._latin_pattern.findall("\n".join(words).lower())
        )
        return codecs.charmap_decode(
            joined_pretokens.encode(), "strict", self._spelling
        )[0].split("\n")[: len(words)]


@lru_cache(maxsize=1)
def pre_tokenizer(definition: str) -> PreTokenizer:
    """Return a cached `PreTokenizer`, built once per Python worker."""
    return PreTokenizer(definition)
