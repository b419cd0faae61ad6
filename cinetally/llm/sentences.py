"""Tokenize texts into sentences of normalized words, undoing common word obfuscations."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cinetally.llm.arrays import Ragged, ranges

# Longer words and sentences are split into chunks, which bounds the work for each without dropping any text.
MAX_WORD_LENGTH = 24
MAX_SENTENCE_WORDS = 24

_MIN_SPELLED_OUT = 4


class Sentences(NamedTuple):
    """`words` has one row of indices into `vocabulary` per sentence. The sentences of text i start at `bounds[i]`."""

    vocabulary: pa.Array
    words: Ragged
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Tokenize texts into lowercase alphanumeric words, so `I.d.i.o.t` and `i d i o t` yield the same word.

        Every text has at least one sentence, and every sentence at least one word, which may be empty.
        """
        split = pc.ascii_split_whitespace(texts)
        tokens = split.flatten().dictionary_encode()
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(tokens.dictionary), r"[^\pL\pN]+", ""
        )
        parts = pc.split_pattern(_truncate_long_words(normalized), " ")
        encoded_parts = parts.values.dictionary_encode()
        ids_by_token = pa.ListArray.from_arrays(
            parts.offsets, encoded_parts.indices
        ).take(tokens.indices)
        token_starts = ids_by_token.offsets.to_numpy()
        text_starts = token_starts[split.offsets.to_numpy()]

        ends_sentence = pc.match_substring_regex(tokens.dictionary, r"[.!?]$").to_numpy(
            zero_copy_only=False
        )
        is_start = np.zeros(len(ids_by_token.values) + 1, bool)
        is_start[text_starts] = True
        vocabulary, word_ids = _join_spelled_out(
            encoded_parts.dictionary, ids_by_token.values.to_numpy(), is_start
        )
        is_start[token_starts[1:][ends_sentence[tokens.indices.to_numpy()]]] = True
        starts = np.flatnonzero(is_start)
        chunk_counts = -(-np.diff(starts) // MAX_SENTENCE_WORDS)
        starts = np.append(
            np.repeat(starts[:-1], chunk_counts)
            + ranges(0, chunk_counts) * MAX_SENTENCE_WORDS,
            len(word_ids),
        )
        return cls(
            vocabulary, Ragged(word_ids, starts), np.searchsorted(starts, text_starts)
        )

    def sums(self, word_values: np.ndarray) -> Ragged:
        """Sum `word_values` (one per vocabulary word) over each sentence, grouping the sums by text."""
        return Ragged(
            np.add.reduceat(word_values[self.words.values], self.words.bounds[:-1]),
            self.bounds,
        )


def _truncate_long_words(words: pa.Array) -> pa.Array:
    is_long = pc.greater(pc.binary_length(words), MAX_WORD_LENGTH)
    split_words = pc.replace_substring_regex(
        words.filter(is_long), f"(.{{{MAX_WORD_LENGTH}}})", r"\1 "
    )
    return pc.replace_with_mask(words, is_long, split_words)


def _join_spelled_out(
    vocabulary: pa.Array, word_ids: np.ndarray, is_text_start: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Replace the first word in a run of single-character words with the word that the run spells."""
    char_positions = np.flatnonzero(
        (pc.utf8_length(vocabulary).to_numpy() == 1)[word_ids]
    )
    run_offsets = np.flatnonzero(
        (np.diff(char_positions, prepend=-2) > 1) | is_text_start[char_positions]
    )
    lengths = np.diff(run_offsets, append=len(char_positions))
    is_spelled_out = lengths >= _MIN_SPELLED_OUT
    word_ids, joined_words = word_ids.copy(), []
    for run_start, length in zip(
        char_positions[run_offsets[is_spelled_out]], lengths[is_spelled_out]
    ):
        for start in range(run_start, run_start + length, MAX_WORD_LENGTH):
            char_ids = word_ids[
                start : min(start + MAX_WORD_LENGTH, run_start + length)
            ]
            joined_words.append("".join(vocabulary.take(char_ids).to_pylist()))
            word_ids[start] = len(vocabulary) + len(joined_words) - 1
    return (
        pa.concat_arrays([vocabulary, pa.array(joined_words, vocabulary.type)]),
        word_ids,
    )
