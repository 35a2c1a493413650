"""Sparse term features for text. A term is a lowercase alphanumeric token or one of its stems."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from payrank.llm.batches import Ragged, lengths_to_offsets
from payrank.llm.ordinal import SparseMatrix
from payrank.llm.words import to_sorted_sets, split_words

# A stem is a fixed-length prefix followed by a dash. Stems generalize to inflections missing from the labelled data.
_STEM_LENGTHS = (4, 5, 6)


def distinct_terms(texts: pa.Array) -> pa.Array:
    """Return the list of distinct terms in each text."""
    vocabulary, words = split_words(texts)
    terms, offsets = _extract_terms(vocabulary)
    encoded = terms.dictionary_encode()
    term_sets = to_sorted_sets(
        _gather_terms_by_text(Ragged(encoded.indices.to_numpy(), offsets), words)
    )
    return pa.ListArray.from_arrays(
        pa.array(term_sets.offsets, pa.int32()),
        encoded.dictionary.take(term_sets.values),
    )


def count_terms(texts: pa.Array, known_terms: pa.Array) -> SparseMatrix:
    """Return a sparse document-term count matrix over `known_terms`."""
    vocabulary, words = split_words(texts)
    terms, offsets = _extract_terms(vocabulary)
    columns = pc.index_in(terms, known_terms).fill_null(-1).to_numpy()
    terms_by_text = _gather_terms_by_text(
        Ragged(columns, offsets).where(columns >= 0), words
    )
    flat_indices, counts = np.unique(
        terms_by_text.row_numbers * len(known_terms) + terms_by_text.values,
        return_counts=True,
    )
    return SparseMatrix(len(texts), *np.divmod(flat_indices, len(known_terms)), counts)


def _extract_terms(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the terms of all words, and each word's offset into it."""
    token_lists = pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+")
    tokens = token_lists.flatten().cast(pa.string())
    lengths = pc.utf8_length(tokens).to_numpy()
    stems = (
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(tokens, 0, n), "", "-")
        for n in _STEM_LENGTHS
    )
    forms = pa.concat_arrays([tokens, *stems])

    n_forms = 1 + len(_STEM_LENGTHS)
    form_indices = np.arange(len(forms)).reshape(n_forms, -1).T.ravel()
    is_long_enough = (lengths[:, None] >= np.array([1, *_STEM_LENGTHS])).ravel()
    valid_indices = Ragged(
        form_indices,
        lengths_to_offsets(token_lists.value_lengths().to_numpy()) * n_forms,
    ).where(is_long_enough)
    return forms.take(valid_indices.values), valid_indices.offsets


def _gather_terms_by_text(terms_by_word: Ragged, words: Ragged) -> Ragged:
    expanded = terms_by_word.take(words.values)
    return Ragged(expanded.values, expanded.offsets[words.offsets])
