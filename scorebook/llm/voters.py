"""Cheap, noisy labeling functions for toxicity, based on lexicons and regex patterns.

A term is a lowercase word (a run of letters), a bigram of two adjacent words, or a prefix stem such as
`idiot*`, which matches any longer word with that prefix.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from scorebook.llm.blocks import RaggedArray, EncodedTexts, combine_windows

STEM_LENGTHS = (4, 5, 6, 7)

# Common abusive words, by theme and language.
SEED_LEXICONS = {
    "stupidity": (
        "cretin",
        "dimwit",
        "dumb",
        "dumbass",
        "imbecil*",
        "idiot",
        "idiot*",
        "moron",
        "moron*",
        "stupid",
    ),
    "contempt": (
        "clown",
        "clowns",
        "coward",
        "jerk",
        "loser",
        "losers",
        "pathetic",
        "useless",
        "worthless",
    ),
    "disgust": (
        "disgusting",
        "filth",
        "filthy",
        "garbage",
        "repulsive",
        "scum",
        "scum*",
        "trash",
        "vermin",
    ),
    "profanity": (
        "asshol*",
        "bastar*",
        "bitch",
        "bitch*",
        "bullshit",
        "crap",
        "fuck",
        "fuck*",
        "shit",
        "shitty",
    ),
    "german": (
        "abschaum",
        "arschloch",
        "dummkopf",
        "scheiße",
        "trottel",
        "versager",
        "vollidiot",
    ),
    "french": ("abrut*", "connar*", "crétin", "imbécile", "merde", "ordure", "salaud"),
    "spanish": (
        "basura",
        "cabrón",
        "escoria",
        "estúpid*",
        "gilipollas",
        "imbécil",
        "mierda",
    ),
}
# Bigrams in which a lexicon word has a literal, non-abusive meaning.
SEED_EXCEPTIONS = (
    *(
        "garbage bag",
        "garbage can",
        "garbage collection",
        "garbage collector",
        "garbage truck",
        "the garbage",
    ),
    *("trash bag", "trash bin", "trash can", "trash folder", "the trash"),
    *("circus clown", "dumb terminal", "jerk chicken", "knee jerk", "soap scum"),
)
# Common abusive phrasings, in RE2 syntax.
SEED_PATTERNS = {
    "name_calling": r"(?i)\byou('re| are)?( such| so)?( an?)? (idiot|moron|loser|stupid|ugly|pathetic|worthless)",
    "threat": r"(?i)\b(?:kill|hurt|beat|destroy|hate) (?:you|yourself)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|drop dead|nobody likes you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
}

# Parallel arrays: token positions within a block, and the id of the term that starts at each position.
Matches = tuple[np.ndarray, np.ndarray]

_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()


def extract_terms(texts: pa.Array) -> EncodedTexts:
    """Return the distinct terms of each text."""
    tokens, forms = _tokenize_and_stem(texts)
    positions, bigrams = _find_bigrams(tokens, forms[0], np.ones(len(forms[0]), bool))
    encoded = pa.concat_arrays([*forms, bigrams.dictionary]).dictionary_encode()
    n_forms = sum(map(len, forms))
    bigram_matches = (
        positions,
        encoded.indices[n_forms:].take(bigrams.indices).to_numpy(),
    )
    return EncodedTexts(
        encoded.dictionary,
        _group_matches_by_text(
            tokens, _match_word_forms(tokens, encoded.indices[:n_forms]), bigram_matches
        ),
    )


def find_terms(
    texts: pa.Array, terms: Sequence[str], exceptions: Sequence[str] = ()
) -> RaggedArray:
    """Return the indices of the `terms` found in each text. `terms` must not contain duplicates.

    A word match is ignored when it is part of a bigram in `exceptions`.
    """
    tokens, forms = _tokenize_and_stem(texts)
    positions, term_ids = _match_word_forms(
        tokens, _index_in(pa.concat_arrays(forms), terms)
    )
    exception_starts, _ = _match_bigrams(tokens, forms[0], exceptions)
    keep_mask = ~np.isin(positions, [exception_starts, exception_starts + 1])
    return _group_matches_by_text(
        tokens,
        (positions[keep_mask], term_ids[keep_mask]),
        _match_bigrams(tokens, forms[0], terms),
    )


def find_term_contexts(
    texts: pa.Array, terms: Sequence[str]
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return the text index, `term`, and `before` and `after` bigrams for every word that matches a term."""
    tokens, forms = _tokenize_and_stem(texts)
    positions, term_ids = _match_word_forms(
        tokens, _index_in(pa.concat_arrays(forms), terms)
    )
    text_indices = tokens.owners[positions]

    def get_words_at(offset: int) -> pa.Array:
        out_of_bounds = (positions + offset < tokens.offsets[text_indices]) | (
            positions + offset >= tokens.offsets[text_indices + 1]
        )
        return forms[0].take(
            pa.array(
                tokens.values.take(positions + offset, mode="clip"), mask=out_of_bounds
            )
        )

    before, after = (
        pc.binary_join_element_wise(get_words_at(offset), get_words_at(offset + 1), " ")
        for offset in (-1, 0)
    )
    return text_indices, {
        "term": pa.array(terms, pa.string()).take(term_ids),
        "before": before,
        "after": after,
    }


def _tokenize_and_stem(texts: pa.Array) -> tuple[RaggedArray, list[pa.Array]]:
    """Return token ids per text and the word forms: the vocabulary, then its stems per length (null if too short)."""
    cleaned = pc.replace_substring_regex(texts, r"[^\pL\pM\x00-\x7F]", " ").cast(
        pa.large_binary()
    )
    encoded = EncodedTexts.of(
        pa.array(
            [text.translate(_LETTERS_ONLY_TABLE) for text in cleaned.to_pylist()],
            pa.string(),
        )
    )
    vocabulary = pc.utf8_lower(encoded.vocabulary)
    lengths = pc.utf8_length(vocabulary)
    stems = [
        pc.if_else(
            pc.greater(lengths, length),
            pc.utf8_replace_slice(vocabulary, length, 1 << 30, "*"),
            None,
        )
        for length in STEM_LENGTHS
    ]
    return encoded.codes, [vocabulary, *stems]


def _index_in(values: pa.Array, value_set: Sequence[str]) -> pa.Array:
    return pc.index_in(values, pa.array(value_set, pa.string()))


def _match_word_forms(tokens: RaggedArray, term_ids: pa.Array) -> Matches:
    """Match words and stems, given the term id (or null) for each form of each vocabulary word."""
    lookup = (
        term_ids.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), len(term_ids) // (1 + len(STEM_LENGTHS)))
        .T
    )
    terms_by_word = RaggedArray(lookup[lookup >= 0], (lookup >= 0).sum(axis=1))
    positions = np.flatnonzero((terms_by_word.lengths > 0)[tokens.values])
    matched_terms = terms_by_word.take(tokens.values[positions])
    return positions[matched_terms.owners], matched_terms.values


def _find_bigrams(
    tokens: RaggedArray, vocabulary: pa.Array, is_candidate: np.ndarray
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Find adjacent candidate words within each text, returning their start positions and the bigrams."""
    positions = combine_windows(
        RaggedArray(np.arange(len(tokens.values)), tokens.lengths),
        2,
        lambda first, _: first,
    ).values
    positions = positions[
        is_candidate[tokens.values[positions]]
        & is_candidate[tokens.values[positions + 1]]
    ]
    codes, unique_pairs = pd.factorize(
        tokens.values[positions].astype(np.int64) << 32 | tokens.values[positions + 1]
    )
    bigrams = pc.binary_join_element_wise(
        *map(vocabulary.take, np.divmod(unique_pairs, 1 << 32)), " "
    )
    return positions, pa.DictionaryArray.from_arrays(codes, bigrams)


def _match_bigrams(
    tokens: RaggedArray, vocabulary: pa.Array, terms: Sequence[str]
) -> Matches:
    bigram_words = [word for term in terms if " " in term for word in term.split(" ")]
    if not bigram_words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    positions, bigrams = _find_bigrams(
        tokens,
        vocabulary,
        _index_in(vocabulary, bigram_words).is_valid().to_numpy(False),
    )
    term_ids = (
        _index_in(bigrams.dictionary, terms)
        .fill_null(-1)
        .take(bigrams.indices)
        .to_numpy()
    )
    return positions[term_ids >= 0], term_ids[term_ids >= 0]


def _group_matches_by_text(tokens: RaggedArray, *matches: Matches) -> RaggedArray:
    positions, term_ids = map(np.concatenate, zip(*matches))
    return _collect_sorted_sets(tokens.owners[positions], term_ids, len(tokens.lengths))


def _collect_sorted_sets(
    text_indices: np.ndarray, ids: np.ndarray, n_texts: int
) -> RaggedArray:
    """Return the sorted, deduplicated ids for each text."""
    packed = np.sort(text_indices << 32 | ids)
    packed = packed[np.diff(packed, prepend=-1) > 0]
    return RaggedArray(
        packed.astype(np.int32), np.bincount(packed >> 32, minlength=n_texts)
    )


@dataclass(frozen=True)
class LabelingFunctions:
    """One labeling function per lexicon and per pattern. Each fires on a matching text and otherwise abstains.

    Lexicons ignore a word when it is part of a bigram in `exceptions`.
    """

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=SEED_LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=SEED_PATTERNS.copy)
    exceptions: Sequence[str] = SEED_EXCEPTIONS

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    @property
    def terms(self) -> list[str]:
        return sorted({term for lexicon in self.lexicons.values() for term in lexicon})

    def with_lexicons(self, lexicons: Mapping[str, Sequence[str]]) -> LabelingFunctions:
        """Return a copy with `lexicons` merged in. Empty lexicons are dropped because they would never fire."""
        return replace(
            self,
            lexicons={
                name: terms
                for name, terms in {**self.lexicons, **lexicons}.items()
                if terms
            },
        )

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return the label matrix: one row per text, with 1 for each labeling function that fires."""
        return self._votes(
            texts, find_terms(texts, self.terms, self.exceptions), self.terms
        )

    def signs_in(self, texts: pa.Array, extra_terms: Sequence[str] = ()) -> RaggedArray:
        """Return each text's active features as indices into `names` + `terms` + `extra_terms`."""
        terms = [*self.terms, *extra_terms]
        matched_terms = find_terms(texts, terms, self.exceptions)
        text_indices, function_ids = np.nonzero(
            self._votes(texts, matched_terms, terms)
        )
        return _collect_sorted_sets(
            np.append(text_indices, matched_terms.owners),
            np.append(function_ids, len(self.names) + matched_terms.values),
            len(texts),
        )

    def _votes(
        self, texts: pa.Array, matched_terms: RaggedArray, terms: Sequence[str]
    ) -> np.ndarray:
        votes = [
            matched_terms.sums(np.isin(terms, list(lexicon))[matched_terms.values]) > 0
            for lexicon in self.lexicons.values()
        ]
        votes += [
            pc.match_substring_regex(texts, pattern).to_numpy(False)
            for pattern in self.patterns.values()
        ]
        return np.column_stack(votes).astype(np.int8)
