"""Vectorised text processing within Spark tasks: size-bounded blocks, dictionary-encoded words and n-grams."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorebook.llm.workspace import distribute_package

# A block needs about 20x its text size in working memory. A text above this size gets its own block.
BLOCK_BYTES = 4 << 20
# For operations that gain little from sharing a vocabulary across many texts.
SMALL_BLOCK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that blocks of very short texts stay bounded too.
ROW_BYTES = 256

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_workers(spark: SparkSession) -> None:
    """Ship the package to Python workers and cap Arrow batches at one block, unless a limit is already set.

    By default a batch uses up to 64 MB in the worker and as much again off-heap in the executor.
    The config is not restored, because lazy evaluation may run a plan long after it was built.
    """
    distribute_package(spark)
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, BLOCK_BYTES)


def block_slices(texts: pa.Array, block_bytes: int | None = None) -> list[slice]:
    """Return slices that split `texts` into blocks of about `block_bytes` (default `BLOCK_BYTES`)."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy() + ROW_BYTES, dtype=np.int64
    )
    boundaries = (
        np.flatnonzero(np.diff(cumulative_bytes // (block_bytes or BLOCK_BYTES))) + 1
    )
    return [
        slice(start, end)
        for start, end in itertools.pairwise([0, *boundaries, len(texts)])
    ]


def map_blocks(
    texts_df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    block_bytes: int | None = None,
) -> DataFrame:
    """Apply `func` to blocks of rows sized by their `text`. It must return the columns of `schema`, keyed by name."""
    configure_workers(texts_df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for block_slice in block_slices(batch["text"], block_bytes):
                yield pa.RecordBatch.from_pydict(
                    func(batch[block_slice]), schema=arrow_schema
                )
        # Workers are reused, so release Arrow's pooled memory to make it available to the next task.
        pa.default_memory_pool().release_unused()

    return texts_df.mapInArrow(process_partition, schema)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


@dataclass
class RaggedArray:
    """Variable-length numeric lists stored in one flat array."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> RaggedArray:
        return cls(
            lists.flatten().to_numpy(),
            pc.list_value_length(lists).to_numpy().astype(np.int64),
        )

    @classmethod
    def from_python(cls, lists: list) -> RaggedArray:
        values = np.fromiter(itertools.chain.from_iterable(lists), np.int32)
        return cls(values, np.fromiter(map(len, lists), np.int64, len(lists)))

    @cached_property
    def offsets(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.lengths)])

    @cached_property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @property
    def positions(self) -> np.ndarray:
        """The index of each value within its list."""
        return concat_ranges(0, self.lengths)

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-list sum of integer `weights`, which are aligned with `values`."""
        totals = np.zeros(len(self.lengths), np.int64)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=np.int64
        )
        return totals

    def take(self, indices: np.ndarray) -> RaggedArray:
        lengths = self.lengths[indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray(self.values[mask], self.sums(mask))

    def expand(self, replacements: RaggedArray) -> RaggedArray:
        """Replace each value n with the elements of `replacements[n]`."""
        expanded = replacements.take(self.values)
        return RaggedArray(expanded.values, self.sums(expanded.lengths))

    def tally(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each list's sorted distinct values and their counts."""
        values = self.values.copy()
        for start, end in itertools.pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.offsets] = True
        return RaggedArray(values, self.lengths).where(is_run_start[:-1]), np.diff(
            np.flatnonzero(is_run_start)
        )

    def to_arrow(self, values: pa.Array | np.ndarray | None = None) -> pa.Array:
        """Convert to an Arrow list array, optionally substituting `values` at the same offsets."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values if values is None else values
        )


@dataclass
class EncodedTexts:
    """Dictionary-encoded texts: each is a list of `codes` that index a shared `vocabulary` of distinct words."""

    vocabulary: pa.Array
    codes: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedTexts:
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, word_lists: pa.Array) -> EncodedTexts:
        """Dictionary-encode lists of strings, treating each non-empty string as a word."""
        encoded = word_lists.flatten().dictionary_encode()
        codes = RaggedArray(
            encoded.indices.to_numpy(),
            pc.list_value_length(word_lists).to_numpy().astype(np.int64),
        )
        non_empty = pc.binary_length(encoded.dictionary).to_numpy() > 0
        return cls(
            encoded.dictionary,
            codes if non_empty.all() else codes.where(non_empty[codes.values]),
        )

    def hashes(self, seed: int = 0) -> RaggedArray:
        """Map each word to a 64-bit hash that is stable across blocks."""
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words, itertools.repeat(seed)),
            np.uint64,
            len(words),
        )
        return RaggedArray(vocab_hashes[self.codes.values], self.codes.lengths)

    def totals(self, weights: pa.Array) -> np.ndarray:
        """Return the per-text sum of word `weights`, which are aligned with the vocabulary."""
        return self.codes.sums(
            weights.to_numpy(zero_copy_only=False)[self.codes.values]
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into one 64-bit hash."""
    return mix64(first * np.uint64(0x9E3779B97F4A7C15) + second)


def number_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Factorise pairs of small integers into dense, collision-free ids."""
    return pd.factorize((first.astype(np.int64) << 32) | second)[0]


def combine_windows(
    words: RaggedArray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> RaggedArray:
    """Return one value per sliding window of `window_size` words in each list, combining shorter windows pairwise."""
    values, current_size = words.values, 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size = current_size + step
    lengths = np.maximum(words.lengths - window_size + 1, 0)
    return RaggedArray(values[concat_ranges(words.offsets[:-1], lengths)], lengths)
