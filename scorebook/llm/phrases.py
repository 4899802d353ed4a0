"""Pre-aggregate phrase counts per block of texts, so the Python worker emits only distinct phrases."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorebook.llm.blocks import RaggedArray, EncodedTexts, hash_pairs, number_pairs

COUNTS_SCHEMA = "lang string, phrase string, a bigint"
# Keep blocks small: the counts are larger than the input text, and Spark needs the memory to aggregate them.
PHRASE_BLOCK_BYTES = 1 << 20

# Lowercases A-Z and maps every segment delimiter to a full stop.
_NORMALISATION_TABLE = bytes(
    ord(".") if byte in b".,;:!?\n\v\f\r" else byte for byte in range(256)
).lower()


class TokenizedSegments:
    """A block's (lang, text) rows flattened into one token sequence, with a full stop ending each segment."""

    def __init__(self, block: pa.RecordBatch):
        texts = block["text"].cast(pa.large_binary()).to_pylist()
        normalised = [
            text.translate(_NORMALISATION_TABLE).replace(b".", b" . ") + b" ."
            for text in texts
        ]
        self._tokens = EncodedTexts.of(pa.array(normalised, pa.string()))
        codes = self._tokens.codes
        languages = block["lang"].dictionary_encode()
        self._languages = EncodedTexts(
            languages.dictionary,
            RaggedArray(languages.indices.to_numpy()[codes.owners], codes.lengths),
        )
        self._is_word = pc.not_equal(self._tokens.vocabulary, ".").to_numpy(
            zero_copy_only=False
        )[codes.values]

    def starts(self, length: int) -> np.ndarray:
        """Return the start positions of all n-grams of `length` words that fit within a segment."""
        positions = np.flatnonzero(self._is_word)
        for offset in range(1, length):
            positions = positions[self._is_word[positions + offset]]
        return positions

    def pair_hashes(self) -> np.ndarray:
        """Return a hash of (language, token, next token) for each position. Hashes are stable across blocks."""
        token_hashes = self._tokens.hashes().values
        return hash_pairs(
            hash_pairs(self._languages.hashes().values, token_hashes)[:-1],
            token_hashes[1:],
        )

    def counts(self, starts_by_length: Mapping[int, np.ndarray]) -> dict:
        """Count the phrases of each length at the given start positions, returning `COUNTS_SCHEMA` columns."""
        columns = zip(
            *(
                self._count(length, starts)
                for length, starts in starts_by_length.items()
            )
        )
        return dict(zip(("lang", "phrase", "a"), map(pa.concat_arrays, columns)))

    def _count(self, length: int, starts: np.ndarray) -> tuple[pa.Array, ...]:
        codes = self._tokens.codes.values
        languages = self._languages.codes.values
        phrase_ids = languages[starts]
        for offset in range(length):
            phrase_ids = number_pairs(phrase_ids, codes[starts + offset])
        counts = np.bincount(phrase_ids)
        phrase_starts = np.zeros(len(counts), np.int64)
        phrase_starts[phrase_ids] = starts
        phrase_starts = phrase_starts[counts > 0]
        words = [
            self._tokens.vocabulary.take(codes[phrase_starts + offset])
            for offset in range(length)
        ]
        phrases = (
            pc.binary_join_element_wise(*words, " ")
            if words
            else pa.repeat("", len(phrase_starts))
        )
        return (
            self._languages.vocabulary.take(languages[phrase_starts]),
            phrases,
            pa.array(counts[counts > 0]),
        )
