"""Find and remove passages that are exact or near duplicates of a passage in an earlier document.

Texts are tokenized into word shingles. Compact windows give every passage one signature per MinHash band. The first
pass matches each window to the first window in the corpus with the same signature, so even a passage shared by a
third of the documents costs only one match per document. Where matches to one source overlap in enough bands, both
text spans are fetched and compared.

That earliest source may contain only part of the passage. The second pass therefore counts shingles to find the
uncovered words that could still belong to a passage, and rare shingles (anchors) of which its source must contain at
least one. Earlier documents containing an anchor are compared in rounds of increasing size, until the words are
covered or no candidates remain.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType
from xxhash import xxh3_128_digest

from cinetally.llm.arrays import Ragged, lengths_to_offsets, ranges, slice_batches
from cinetally.llm.compact_windows import band_windows
from cinetally.llm.corpus import select_texts_with_unique_ids, stores_result
from cinetally.llm.set_tiles import SimilarityConfig
from cinetally.llm.shingles import shingle_hashes, word_starts
from cinetally.llm.tallies import ChunkedCorpus, Entries
from cinetally.operators.joins import join_salted
from cinetally.schema import struct_of
from cinetally.session import task_count
from cinetally.workspace import materialize

# Fetch texts in segments to avoid copying a long source in full for every passage that matches it.
_SEGMENT_WORDS = 64
_SLICE_BYTES = 1 << 18
# The number of candidate sources tried per shingle grows by roughly this factor each round.
_WAVE_GROWTH = 32

_CANDIDATES_SCHEMA = "doc_id bigint, source_doc_id bigint, start bigint, stop bigint, source_start bigint, source_stop bigint"
# A shingle's anchor key is (origin, count): the first document containing it and its corpus frequency.
# Adjacent shingles usually share a key, so the keys are run-length encoded.
_SPANS_SCHEMA = struct_of(
    **dict.fromkeys(("doc_id", "start"), LongType()),
    **dict.fromkeys(("shingles", "digest"), BinaryType()),
    **dict.fromkeys(("origins", "counts", "run_lengths"), ArrayType(LongType())),
)
_ANCHORS_SCHEMA = "doc_id bigint, start bigint, origin bigint, count bigint"
_PASSAGES_SCHEMA = struct_of(
    **dict.fromkeys(
        ("doc_id", "start", "length", "source_doc_id", "source_start", "source_length"),
        LongType(),
    ),
    similarity=DoubleType(),
)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Passage search settings.

    Passages have at least `min_words` words. Sources that match in at least `min_bands` of `bands` are tried first.
    """

    min_words: int = 50
    likeness: SimilarityConfig = SimilarityConfig()
    bands: int = 6
    hashes_per_band: int = 2
    min_bands: int = 2

    @property
    def span(self) -> int:
        """The number of shingles in the shortest passage."""
        return self.min_words - self.likeness.words + 1

    @property
    def min_shared(self) -> int:
        """The minimum overlap for two windows of `span` distinct shingles to meet the similarity threshold."""
        return math.ceil(
            2 * self.span * self.likeness.percent / (100 + self.likeness.percent)
        )


@stores_result
def find_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per passage that duplicates a passage in a document with a smaller id (its source).

    A passage covers `length` words of `doc_id` from the zero-based word offset `start`; `source_doc_id`,
    `source_start` and `source_length` locate the original. `similarity` is the exact Jaccard similarity of their
    shingles. Passages may overlap, but none is contained in another. Additional sources are searched only for words
    not yet covered, so a passage with several sources reports one of them, not necessarily the earliest.

    Null, empty and short texts have no passages, and repeats within a document are not reported. Rows with a null
    id are dropped, rows with the same id count as one document, and empty input returns an empty result.
    """
    docs = select_texts_with_unique_ids(docs)
    corpus = ChunkedCorpus(docs)
    verified = _match_remaining_sources(
        _from_first_holders(docs, corpus, config), corpus, config
    )
    end = col("start") + col("length")
    source_cols = ("source_doc_id", "source_start", "source_length")
    doc_window = Window.partitionBy("doc_id").orderBy(
        "start", desc("length"), desc("similarity"), *source_cols
    )
    max_prev_end = zeroifnull(
        F.max(end).over(doc_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    return (
        verified.withColumn("reached", max_prev_end)
        .where(end > col("reached"))
        .drop("reached")
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove passages and their trailing whitespace, returning `doc_id`, `text` and `removed_words` per document."""
    spans = passages.groupBy("doc_id").agg(
        collect_list(array("start", "length")).alias("spans")
    )
    docs_with_spans = select_texts_with_unique_ids(docs).join(spans, "doc_id", "left")
    return docs_with_spans.mapInArrow(
        _remove_spans, "doc_id bigint, text string, removed_words bigint"
    )


@stores_result
def _from_first_holders(
    docs: DataFrame, corpus: ChunkedCorpus, config: PassageSearchConfig
) -> DataFrame:
    """Find the passages whose source is the first document containing their signatures."""
    # Keep enough signature bits for a collision rate of about 1 in 10,000. A collision costs a passage one band.
    key_bits = min(63, corpus.size.bit_length() + 10)
    candidates = materialize(
        corpus.tally(partial(_read_chunk, config, key_bits), _CANDIDATES_SCHEMA, 2),
        "passage-candidates",
    )
    return _with_texts(candidates, docs).mapInArrow(
        partial(_verify_candidates, config), _PASSAGES_SCHEMA
    )


def _read_chunk(
    config: PassageSearchConfig, key_bits: int, chunk: pa.RecordBatch
) -> tuple[Entries, Callable]:
    parts = [
        _compute_band_windows(batch, config)
        for batch in slice_batches([chunk], _SLICE_BYTES)
    ]
    windows = {
        name: np.concatenate([part[name] for part in parts]) for name in parts[0]
    }
    keys = (windows.pop("signature") >> (64 - key_bits)).view(np.int64)
    entries = Entries(keys, np.ones_like(keys), windows["doc_id"], windows.pop("pivot"))

    def build_candidates(totals: Entries) -> pa.Table:
        repeats = np.flatnonzero(totals.doc_id < entries.doc_id)
        shift = totals.position[repeats] - entries.position[repeats]
        matches = pd.DataFrame(
            {name: column[repeats] for name, column in windows.items()}
        )
        return _merge_overlapping_matches(
            matches.assign(source_doc_id=totals.doc_id[repeats], shift=shift), config
        )

    return entries, build_candidates


def _compute_band_windows(
    batch: pa.RecordBatch, config: PassageSearchConfig
) -> dict[str, np.ndarray]:
    tokens = shingle_hashes(batch["text"], config.likeness.words)
    bands = [
        band_windows(tokens, config.span, band, config.hashes_per_band)
        for band in range(config.bands)
    ]
    order = np.argsort(
        np.concatenate([windows.first for windows in bands]), kind="stable"
    )
    signature, first, last, pivot = (
        np.concatenate(column)[order] for column in zip(*bands)
    )
    band = np.repeat(
        np.arange(config.bands), [len(windows.first) for windows in bands]
    )[order]
    counts = np.diff(np.searchsorted(first, tokens.bounds))
    doc_offset = tokens.bounds[:-1].repeat(counts)
    positions = {
        "first": first - doc_offset,
        "last": last - doc_offset,
        "pivot": pivot - doc_offset,
    }
    return {
        "doc_id": batch["doc_id"].to_numpy().repeat(counts),
        "band": band,
        "signature": signature,
    } | positions


def _merge_overlapping_matches(
    matches: pd.DataFrame, config: PassageSearchConfig
) -> pa.Table:
    """Merge overlapping word intervals with the same source, keeping those matched in at least `min_bands` bands."""
    pair_keys = ["doc_id", "source_doc_id"]
    matches = matches.sort_values([*pair_keys, "first"], ignore_index=True)
    start = matches["first"]
    stop = matches["last"] + config.min_words
    max_prev_stop = stop.groupby([matches[name] for name in pair_keys]).cummax().shift()
    interval_id = (~matches.duplicated(pair_keys) | (start >= max_prev_stop)).cumsum()
    # Pad the source range, because a shingle that repeats within a passage can match a different occurrence.
    source_start = (start + matches["shift"] - config.span).clip(lower=0)
    source_stop = stop + matches["shift"] + config.span
    intervals = matches.assign(
        start=start, stop=stop, source_start=source_start, source_stop=source_stop
    )
    bound_aggs = {
        "start": "min",
        "stop": "max",
        "source_start": "min",
        "source_stop": "max",
    }
    merged = intervals.groupby(interval_id).agg(
        dict.fromkeys(pair_keys, "first") | bound_aggs | {"band": "nunique"}
    )
    return pa.Table.from_pandas(
        merged[merged["band"] >= config.min_bands].drop(columns="band"),
        preserve_index=False,
    )


def _with_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Add `text` and `source_text` to each candidate, built from the segments that its two spans overlap."""

    def build_segment_request(doc_id_col: str, start_col: str, stop_col: str) -> Column:
        segments = sequence(
            floor(col(start_col) / _SEGMENT_WORDS),
            floor((col(stop_col) - 1) / _SEGMENT_WORDS),
        )
        return struct(col(doc_id_col).alias("holder"), segments.alias("segments"))

    def concat_segments(doc_id_col: str) -> Column:
        doc_segment = when(col("holder") == col(doc_id_col), struct("segment", "words"))
        return array_join(sort_array(collect_list(doc_segment))["words"], "")

    sides = array(
        build_segment_request("doc_id", "start", "stop"),
        build_segment_request("source_doc_id", "source_start", "source_stop"),
    )
    requests = (
        candidates.select("*", inline(sides))
        .withColumn("segment", explode("segments"))
        .drop("segments")
    )
    segments_by_doc = requests.groupBy(col("holder").alias("doc_id")).agg(
        collect_set("segment").alias("segments")
    )
    # Force sort-merge joins: the optimizer would broadcast both tables based on the size of the materialized
    # candidates, although they are many times larger.
    requested_docs = docs.join(segments_by_doc.hint("merge"), "doc_id")
    segments = requested_docs.mapInArrow(
        _extract_segments, "holder bigint, segment bigint, words string"
    )
    return (
        join_salted(
            requests,
            materialize(segments, "passage-segments").hint("merge"),
            ["holder", "segment"],
        )
        .repartition("doc_id")
        .groupBy(*candidates.columns)
        .agg(
            concat_segments("doc_id").alias("text"),
            concat_segments("source_doc_id").alias("source_text"),
        )
    )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        parent_rows = batch["segments"].value_parent_indices().to_numpy()
        segments = batch["segments"].flatten()
        texts = Ragged.of_bytes(batch["text"])
        word_indices = segments.to_numpy() * _SEGMENT_WORDS
        start, stop = _word_byte_offsets(
            texts, parent_rows, np.stack([word_indices, word_indices + _SEGMENT_WORDS])
        )
        data = texts.values.tobytes()
        segment_texts = pa.array(
            [data[a:b] for a, b in zip(start.tolist(), stop.tolist())], pa.binary()
        ).cast("string")
        yield pa.record_batch(
            {
                "holder": batch["doc_id"].take(parent_rows),
                "segment": segments,
                "words": segment_texts,
            }
        )


def _word_byte_offsets(
    texts: Ragged, rows: np.ndarray, word_indices: np.ndarray
) -> np.ndarray:
    """Return the starting byte offset of each word, or the end of its row if the word index is out of range."""
    starts = word_starts(texts)
    offsets = np.append(starts.values, 0).take(
        starts.bounds[rows] + word_indices, mode="clip"
    )
    return np.where(
        word_indices < starts.lengths[rows], offsets, texts.bounds[rows + 1]
    )


def _verify_candidates(
    config: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    extra_words = config.likeness.words - 1
    for batch in slice_batches(batches, _SLICE_BYTES):
        targets, sources = (
            shingle_hashes(batch[name], config.likeness.words).rows()
            for name in ("text", "source_text")
        )
        passages = []
        for candidate, target, source in zip(
            batch.drop_columns(["text", "source_text"]).to_pylist(), targets, sources
        ):
            target = target[candidate["start"] % _SEGMENT_WORDS :][
                : candidate["stop"] - candidate["start"] - extra_words
            ]
            source_offset = (
                candidate["source_start"] - candidate["source_start"] % _SEGMENT_WORDS
            )
            passages += _build_passage_rows(
                candidate | {"source_start": source_offset}, target, source, config
            )
        if passages:
            yield pa.RecordBatch.from_pylist(passages)


def _match_remaining_sources(
    passages: DataFrame, corpus: ChunkedCorpus, config: PassageSearchConfig
) -> DataFrame:
    """Extend `passages` with matches from any earlier document that cover more words, comparing whole spans."""
    # Count shingles by enough leading hash bits to make collisions rare. A collision only adds a candidate source.
    key_bits = min(63, corpus.size.bit_length() + 2)
    spans = materialize(
        corpus.tally(partial(_read_shingles, config, key_bits), _SPANS_SCHEMA, 2),
        "passage-stretches",
    )
    span_keys = ["doc_id", "start"]
    source_keys = ["source_doc_id", "source_start"]
    anchor_keys = ["origin", "count"]
    anchors = materialize(
        _find_uncovered_anchors(spans, passages, config), "passage-anchors"
    )
    if anchors.isEmpty():
        return passages

    def semi_join(df: DataFrame, filter_df: DataFrame, keys: list[str]) -> DataFrame:
        return materialize(
            df.join(
                filter_df.select(*keys).distinct().hint("merge"), keys, "left_semi"
            ),
            "passage-rest",
        )

    postings = semi_join(_build_inverted_index(spans), anchors, anchor_keys)
    sources = semi_join(
        spans.select(*span_keys, "shingles").toDF(*source_keys, "source_shingles"),
        postings,
        source_keys,
    )
    spans = semi_join(spans, anchors, span_keys)
    results = [passages]
    seen_pairs = []
    rank_range = range(1)
    while not anchors.isEmpty():
        round_postings = postings.where(
            col("turn").between(rank_range.start, rank_range.stop - 1)
        )
        pairs = join_salted(anchors, round_postings.hint("merge"), anchor_keys).where(
            col("source_doc_id") < col("doc_id")
        )
        pairs = pairs.select(*span_keys, *source_keys).distinct()
        if seen_pairs:
            pairs = pairs.join(
                reduce(DataFrame.union, seen_pairs).hint("merge"),
                pairs.columns,
                "left_anti",
            )
        seen_pairs.append(pairs := materialize(pairs, "passage-pairs"))
        if not pairs.isEmpty():
            candidates = (
                join_salted(pairs, sources.hint("merge"), source_keys)
                .repartition(task_count(pairs.sparkSession), *span_keys)
                .join(spans.select(*span_keys, "shingles").hint("merge"), span_keys)
            )
            results.append(
                materialize(
                    candidates.mapInArrow(
                        partial(_compare_spans, config), _PASSAGES_SCHEMA
                    ),
                    "passages",
                )
            )
            anchors = materialize(
                _find_uncovered_anchors(
                    spans, reduce(DataFrame.union, results), config
                ),
                "passage-anchors",
            )
        rank_range = range(rank_range.stop, rank_range.stop * _WAVE_GROWTH)
        anchors = anchors.where(col("count") > rank_range.start)
    return reduce(DataFrame.union, results)


def _read_shingles(
    config: PassageSearchConfig, key_bits: int, chunk: pa.RecordBatch
) -> tuple[Entries, Callable]:
    """Count all shingles, then keep the spans with enough repeated shingles to contain a passage or a source."""
    hashed = [
        shingle_hashes(batch["text"], config.likeness.words)
        for batch in slice_batches([chunk], _SLICE_BYTES)
    ]
    shingles = np.concatenate([part.values for part in hashed])
    sizes = np.concatenate([part.lengths for part in hashed])
    keys = (shingles >> (64 - key_bits)).view(np.int64)
    doc_ids = chunk["doc_id"].to_numpy()
    bounds = lengths_to_offsets(sizes)
    window_size = config.span
    min_repeated = config.span * config.likeness.percent / 100

    def build_spans(totals: Entries) -> pa.Table:
        is_repeated, rows = totals.count > 1, []
        for row in np.flatnonzero(
            np.diff(lengths_to_offsets(is_repeated)[bounds]) >= min_repeated
        ):
            density = _rolling_sum(
                is_repeated[bounds[row] : bounds[row + 1]], window_size
            )
            for starts in _group_contiguous_windows(
                bounds[row] + np.flatnonzero(density >= min_repeated), window_size
            ):
                span = slice(starts[0], starts[-1] + window_size)
                trimmed = _trim_range(is_repeated, span.start, span.stop)
                content = (
                    shingles[span].tobytes(),
                    xxh3_128_digest(shingles[trimmed.start : trimmed.stop]),
                )
                origins = totals.doc_id[span]
                counts = totals.count[span]
                run_starts = np.flatnonzero(
                    np.append(
                        True,
                        (origins[1:] != origins[:-1]) | (counts[1:] != counts[:-1]),
                    )
                )
                encoded_keys = (
                    origins[run_starts],
                    counts[run_starts],
                    np.diff(run_starts, append=len(counts)),
                )
                rows.append(
                    (doc_ids[row], span.start - bounds[row], *content, *encoded_keys)
                )
        return pa.Table.from_struct_array(
            pa.array(rows, pa.struct(to_arrow_schema(_SPANS_SCHEMA)))
        )

    return (
        Entries(
            keys, np.ones_like(keys), np.repeat(doc_ids, sizes), np.zeros_like(keys)
        ),
        build_spans,
    )


def _build_inverted_index(spans: DataFrame) -> DataFrame:
    """Map each anchor key to the spans containing it, keeping only the first of any duplicate spans.

    `turn` ranks the order in which spans are tried. It is less than the count, and 0 for the origin document.
    """
    first_spans = (
        spans.groupBy("digest")
        .agg(F.min(struct("doc_id", "start")).alias("first"))
        .select("first.*")
    )
    anchor_keys = inline(array_distinct(arrays_zip("origins", "counts"))).alias(
        "origin", "count"
    )
    postings = spans.join(first_spans.hint("merge"), ["doc_id", "start"]).select(
        col("doc_id").alias("source_doc_id"),
        col("start").alias("source_start"),
        anchor_keys,
    )
    hashed_rank = greatest(
        pmod(xxhash64("source_doc_id", "source_start"), "count"), lit(1)
    )
    rank = when(col("source_doc_id") == col("origin"), 0).otherwise(hashed_rank)
    return postings.where(col("count") > 1).withColumn("turn", rank)


def _find_uncovered_anchors(
    spans: DataFrame, passages: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return each span's anchor keys. A source needs at least one of them to cover a word that `passages` miss."""
    coverage = passages.groupBy("doc_id").agg(
        flatten(collect_set(array("start", "length"))).alias("spans")
    )
    spans_with_coverage = spans.drop("shingles", "digest").join(
        coverage.hint("merge"), "doc_id", "left"
    )
    return spans_with_coverage.mapInArrow(
        partial(_choose_anchors, config), _ANCHORS_SCHEMA
    )


def _choose_anchors(
    config: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key_columns = (batch[name].to_numpy().tolist() for name in ("doc_id", "start"))
        list_columns = (
            _lists_to_ragged(batch[name]).rows()
            for name in ("origins", "counts", "run_lengths", "spans")
        )
        anchors = []
        for doc_id, start, origins, counts, run_lengths, covered_spans in zip(
            *key_columns, *list_columns
        ):
            if run_lengths[origins < doc_id].sum() < config.min_shared:
                continue
            origins = origins.repeat(run_lengths)
            counts = counts.repeat(run_lengths)
            is_covered = np.zeros(len(counts) + config.likeness.words - 1, bool)
            for first, length in covered_spans.reshape(-1, 2).tolist():
                is_covered[max(first - start, 0) : max(first + length - start, 0)] = (
                    True
                )
            is_anchor = _select_rarest_shingles(
                origins < doc_id, counts, is_covered, config
            )
            anchor_keys = set(
                zip(origins[is_anchor].tolist(), counts[is_anchor].tolist())
            )
            anchors += [
                {"doc_id": doc_id, "start": start, "origin": origin, "count": count}
                for origin, count in anchor_keys
            ]
        if anchors:
            yield pa.RecordBatch.from_pylist(anchors)


def _lists_to_ragged(lists: pa.ListArray) -> Ragged:
    """Convert a column of numeric lists to a ragged array, treating nulls as empty lists."""
    return Ragged(
        lists.flatten().to_numpy(),
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
    )


def _select_rarest_shingles(
    is_seen: np.ndarray,
    counts: np.ndarray,
    is_covered: np.ndarray,
    config: PassageSearchConfig,
) -> np.ndarray:
    """Select the rarest shingles seen in earlier documents until the rest cannot form a passage with an uncovered word.

    Covering more words never adds an anchor, so an anchor in a later round has already been compared with the
    candidate sources of all previous rounds.
    """
    window_size = config.span
    extra_words = config.likeness.words - 1
    is_remaining = is_seen.copy()
    while True:
        [dense] = (
            _rolling_sum(is_remaining, window_size) >= config.min_shared
        ).nonzero()
        spans = (
            _trim_range(is_remaining, starts[0], starts[-1] + window_size)
            for starts in _group_contiguous_windows(dense, window_size)
        )
        spans = [
            slice(span.start, span.stop) for span in spans if len(span) >= window_size
        ]
        if not (
            spans := [
                span
                for span in spans
                if not is_covered[span.start : span.stop + extra_words].all()
            ]
        ):
            return is_seen & ~is_remaining
        for span in spans:
            is_remaining[span] &= counts[span] > counts[span][is_remaining[span]].min()


def _compare_spans(
    config: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES, "source_shingles"):
        targets, sources = (
            Ragged.of_bytes(batch[name], np.uint64).rows()
            for name in ("shingles", "source_shingles")
        )
        pairs = zip(
            batch.drop_columns(["shingles", "source_shingles"]).to_pylist(),
            targets,
            sources,
        )
        if passages := [
            passage for pair in pairs for passage in _build_passage_rows(*pair, config)
        ]:
            yield pa.RecordBatch.from_pylist(passages)


def _build_passage_rows(
    pair: dict, target: np.ndarray, source: np.ndarray, config: PassageSearchConfig
) -> Iterator[dict]:
    """Yield the passage rows for two shingle sequences that begin at the pair's `start` and `source_start`."""
    extra_words = config.likeness.words - 1
    for span, source_span, similarity in _find_similar_spans(target, source, config):
        location = (pair["doc_id"], pair["start"] + span.start, len(span) + extra_words)
        source_location = (
            pair["source_doc_id"],
            pair["source_start"] + source_span.start,
            len(source_span) + extra_words,
        )
        yield dict(
            zip(_PASSAGES_SCHEMA.names, (*location, *source_location, similarity))
        )


def _find_similar_spans(
    target: np.ndarray, source: np.ndarray, config: PassageSearchConfig
) -> Iterator[tuple[range, range, float]]:
    """Yield each span of `target` that is dense in `source` shingles, with its matching source span and similarity.

    A span that is dense in every window can still miss the similarity threshold as a whole. Its denser subspans are
    then searched first, followed by the rest; a span of uniform density is split in half.
    """
    window_size = config.span
    likeness = config.likeness
    source_order = source.argsort()
    sorted_source = source[source_order]
    is_shared = _isin_sorted(target, sorted_source)
    density = _rolling_sum(is_shared, window_size)

    # Cached because repetitive text produces the same shingle set for many spans.
    @cache
    def find_source_match(
        shingle_bytes: bytes, length: int
    ) -> tuple[range, float] | None:
        shingles = np.frombuffer(shingle_bytes, target.dtype)
        first = sorted_source.searchsorted(shingles)
        occurrences = sorted_source.searchsorted(shingles, "right") - first
        # The overlap with the whole source is an upper bound on the overlap with any of its spans.
        max_overlap = np.count_nonzero(occurrences)
        if not likeness.holds(max_overlap, len(shingles), max_overlap):
            return None
        match_indices = (
            first[occurrences > 0]
            if occurrences.max() == 1
            else ranges(first, occurrences)
        )
        source_span = _find_densest_range(np.sort(source_order[match_indices]), length)
        source_shingles = _sorted_unique(source[source_span.start : source_span.stop])
        overlap = np.count_nonzero(_isin_sorted(shingles, source_shingles))
        if not likeness.holds(overlap, len(shingles), len(source_shingles)):
            return None
        return source_span, overlap / (len(shingles) + len(source_shingles) - overlap)

    pending = _group_contiguous_windows(
        (density >= config.min_shared).nonzero()[0], window_size
    )
    is_matched = np.zeros(len(target), bool)
    while pending:
        starts = pending.pop()
        span = _trim_range(is_shared, starts[0], starts[-1] + window_size)
        if len(span) < window_size or is_matched[span.start : span.stop].all():
            continue
        if match := find_source_match(
            _sorted_unique(target[span.start : span.stop]).tobytes(), len(span)
        ):
            is_matched[span.start : span.stop] = True
            yield span, *match
        elif len(starts) > 1:
            densities = density[starts]
            half = (len(starts) + 1) // 2
            if (is_denser := densities > densities.min()).any():
                pending += _group_contiguous_windows(
                    starts[~is_denser], window_size
                ) + _group_contiguous_windows(starts[is_denser], window_size)
            else:
                pending += [starts[:half], starts[half:]]


def _isin_sorted(shingles: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(sorted_values.searchsorted(shingles), mode="clip")
        == shingles
    )


def _sorted_unique(shingles: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(shingles)
    is_first = np.empty(len(shingles), bool)
    is_first[0], is_first[1:] = True, sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def _group_contiguous_windows(starts: np.ndarray, window_size: int) -> list[np.ndarray]:
    """Split sorted window starts into groups of overlapping or adjacent windows."""
    if not len(starts):
        return []
    if starts[-1] - starts[0] + 1 - len(starts) < window_size:
        return [starts]
    [gaps] = (starts[1:] - starts[:-1] > window_size).nonzero()
    return [
        starts[prev_last + 1 : last + 1]
        for prev_last, last in pairwise([-1, *gaps.tolist(), len(starts) - 1])
    ]


def _find_densest_range(positions: np.ndarray, max_length: int) -> range:
    """Return the range of at most `max_length` covering the most sorted `positions`, trimmed to those it covers."""
    if positions[-1] - positions[0] < max_length:
        return range(positions[0], positions[-1] + 1)
    ends = positions.searchsorted(positions + max_length)
    best = (ends - np.arange(len(positions))).argmax()
    return range(positions[best], positions[ends[best] - 1] + 1)


def _rolling_sum(flags: np.ndarray, window_size: int) -> np.ndarray:
    prefix_sums = np.zeros(len(flags) + 1, np.int64)
    flags.cumsum(out=prefix_sums[1:])
    return prefix_sums[window_size:] - prefix_sums[:-window_size]


def _trim_range(flags: np.ndarray, start: int, stop: int) -> range:
    """Trim a range to its first and last set flags."""
    flag_bytes = flags[start:stop].tobytes()
    return range(start + flag_bytes.index(1), start + flag_bytes.rindex(1) + 1)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        texts = Ragged.of_bytes(batch["text"])
        parent_rows = batch["spans"].value_parent_indices().to_numpy()
        word_bounds = (
            batch["spans"].flatten().flatten().to_numpy().reshape(-1, 2).cumsum(axis=1)
        )
        keep_mask = np.ones(len(texts.values), bool)
        for start, stop in _word_byte_offsets(texts, parent_rows, word_bounds.T).T:
            keep_mask[start:stop] = False
        remaining_bytes = Ragged(
            texts.values[keep_mask], lengths_to_offsets(keep_mask)[texts.bounds]
        )
        removed_words = (
            word_starts(texts).lengths - word_starts(remaining_bytes).lengths
        )
        remaining_text = remaining_bytes.to_binary().cast("string")
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": remaining_text,
                "removed_words": removed_words,
            }
        )
