"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

An n-gram is one to three characters of a lowercased, space-padded word. It is packed into a single integer,
21 bits per character. A profile sorts n-grams by descending frequency, breaking ties by packed value.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from cinetally.llm.arrays import to_code_points, slice_batches
from cinetally.llm.corpus import select_texts, sanitized_text
from cinetally.operators.ranking import top_n_per_group

UNDETERMINED = "und"
# Profiles are sent to every task, so their number is capped. Training fails above this limit.
MAX_LANGUAGES = 500

_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_SLICE_BYTES = 1 << 18
_MAX_CHUNK_LETTERS = 1 << 19
_MAX_BUFFERED_COUNTS = 1 << 19


@dataclass(frozen=True)
class LanguageProfiles:
    """`ranks[i, j]` is the zero-based rank of `grams[i]` in the profile of `languages[j]`, or `2 * size` if absent."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, code_points: np.ndarray) -> tuple[str, float]:
        """Return the language with the smallest out-of-place distance and its score, 1 minus the normalized distance."""
        ngrams, counts = _count_ngrams(code_points)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        row_indices = np.searchsorted(self.grams, profile) % len(self.grams)
        out_of_place = np.minimum(
            np.abs(self.ranks[row_indices] - np.arange(len(profile))[:, None]),
            self.size,
        )
        out_of_place[self.grams[row_indices] != profile] = self.size
        distances = out_of_place.sum(axis=0)
        return self.languages[distances.argmin()], 1 - distances.min() / (
            len(profile) * self.size
        )


def train_profiles(labelled_docs: DataFrame, size: int = 400) -> LanguageProfiles:
    """Build a profile of the `size` most frequent n-grams in `text` for each non-null `lang`."""
    counts = (
        labelled_docs.where(col("lang").isNotNull())
        .select(col("lang").cast("string"), sanitized_text())
        .mapInArrow(_count_batch_ngrams, "lang string, gram bigint, count bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    ranked = top_n_per_group(counts, ["lang"], [desc("count"), asc("gram")], size)
    entries = ranked.limit(MAX_LANGUAGES * size + 1).toArrow()
    languages, column_indices = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    ngrams, row_indices = np.unique(entries["gram"].to_numpy(), return_inverse=True)
    ranks = np.full(
        (len(ngrams), len(languages)), 2 * size, np.min_scalar_type(2 * size)
    )
    ranks[row_indices, column_indices] = entries["place"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row's `doc_id`, predicted language `lang_pred`, and similarity `score` from 0 to 1.

    Null texts and texts without letters get `und` with score 0, as do all texts if `profiles` has no languages.
    Ties are broken by language name. Rows are scored independently, so duplicate rows and null ids pass through.
    """
    return select_texts(docs).mapInArrow(
        partial(_identify_batches, profiles),
        "doc_id bigint, lang_pred string, score double",
    )


def _identify_batches(
    profiles: LanguageProfiles, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        languages, scores = zip(
            *map(profiles.nearest, _normalize_letters(batch["text"].to_pylist()))
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
        )


def _count_batch_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per language, pre-aggregated in a bounded buffer to limit memory use."""
    buffer, buffered_rows = [], 0
    for batch in slice_batches(batches, _SLICE_BYTES):
        for language, texts in batch.to_pandas().groupby("lang")["text"]:
            [code_points] = _normalize_letters([" ".join(texts)])
            ngrams, counts = _count_ngrams(code_points)
            buffer.append(
                pa.table(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )
            )
            buffered_rows += len(ngrams)
        if buffered_rows > _MAX_BUFFERED_COUNTS:
            yield from _sum_counts(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield from _sum_counts(buffer)


def _sum_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    sums = (
        pa.concat_tables(counts)
        .group_by(["lang", "gram"], use_threads=False)
        .aggregate([("count", "sum")])
    )
    return sums.rename_columns({"count_sum": "count"}).to_batches()


def _normalize_letters(strings: Sequence[str]) -> list[np.ndarray]:
    """Convert each string to space-padded, lowercase code points, replacing non-letters with spaces."""
    padded = [f" {string}  " for string in strings]
    code_points = to_code_points(
        "".join(padded), lambda char: char.lower()[0] if char.isalpha() else " "
    )
    return np.split(code_points, np.cumsum(list(map(len, padded[:-1])), dtype=np.int64))


def _count_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams at interior positions and their counts. Long texts are split recursively."""
    if len(code_points) > _MAX_CHUNK_LETTERS:
        middle = len(code_points) // 2
        halves = _count_ngrams(code_points[: middle + 1]), _count_ngrams(
            code_points[middle - 1 :]
        )
        ngrams, counts = map(np.concatenate, zip(*halves))
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)
    is_letter = code_points != _SPACE
    codes64 = code_points.astype(np.int64)
    is_inner_letter = is_letter[1:-1]
    bigrams = codes64[:-2] << _CODE_POINT_BITS | codes64[1:-1]
    trigrams = bigrams << _CODE_POINT_BITS | codes64[2:]
    ngrams = np.concatenate(
        [
            codes64[1:-1][is_inner_letter],
            bigrams[is_letter[:-2] | is_inner_letter],
            trigrams[is_inner_letter],
        ]
    )
    return np.unique(ngrams, return_counts=True)
