"""Mix sources according to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated and split into numbered blocks. Every output shard samples its number of
slots per source from a multinomial. A source's slots are numbered consecutively, and a pseudorandom permutation
maps each number to a block, so blocks are sampled without replacement within each epoch.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    every,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cinetally.llm.arrays import ranges, splitmix64
from cinetally.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    group_round_robin,
    select_texts_with_unique_ids,
    deduplicate_by_id,
)
from cinetally.operators.joins import join_lookup
from cinetally.operators.ranking import with_global_rank
from cinetally.session import task_count
from cinetally.workspace import materialize

# The shards of a series are sampled sequentially in one task. Series are independent of each other.
_SHARDS_PER_SERIES = 16
_FEISTEL_ROUNDS = 6
_SLOTS_SCHEMA = (
    "shard bigint, slot bigint, source_no int, epoch bigint, block bigint, words bigint"
)


@dataclass(frozen=True)
class MixingConfig:
    """Mixing settings. The output targets `share` times the corpus word count, with at most `max_epochs` per source."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class MixResult:
    """The result of `mix_sources`.

    `sources` lists each `source` with its `source_size` and `target` in words. `spans` describes the mix: each row
    places `length` words of `doc_id`, beginning at word `start`, at word `offset` of the block in `shard` and `slot`.
    `epoch` is the zero-based pass over that source. `documents` lists each `doc_id` with its `size`.
    """

    documents: DataFrame
    sources: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's `doc_id`, `size`, `source_size`, `target` and words `taken`, including repeats."""
        sampled_words = self.spans.groupBy("doc_id").agg(F.sum("length").alias("taken"))
        return self.documents.join(sampled_words, "doc_id", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
        )

    def excerpts(self, docs: DataFrame) -> DataFrame:
        """Return the mix as rows of `docs`.

        A document fully sampled in an epoch is emitted unchanged. Otherwise, each span becomes a row with its text.
        """
        is_whole = F.sum("length").over(Window.partitionBy("doc_id", "epoch")) == col(
            "size"
        )
        spans_by_doc = (
            self.spans.repartition("doc_id")
            .withColumn("whole", is_whole)
            .filter(~col("whole") | (col("start") == 0))
            .groupBy("doc_id")
            .agg(
                collect_list(struct("whole", "start", "length")).alias("uses"),
                every("whole").alias("uncut"),
            )
        )
        words = when(
            ~col("uncut"),
            regexp_extract_all(
                "row.text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
            ),
        )
        excerpt = array_join(
            F.slice("words", col("start").cast("int") + 1, col("length").cast("int")),
            "",
        )
        text = when(col("whole"), col("row.text")).otherwise(excerpt)
        return (
            deduplicate_by_id(docs)
            .select("doc_id", struct("*").alias("row"))
            .join(spans_by_doc, "doc_id")
            .select("row", "uses", words.alias("words"))
            .select("row", "words", inline("uses"))
            .select(col("row").withField("text", text).alias("row"))
            .select("row.*")
        )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return a materialized table of `doc_id`, `source` and `size` in words, which is 0 for a null text.

    Rows with a null id are dropped, and rows with the same id count as one document.
    """
    documents = select_texts_with_unique_ids(docs, col("source").cast("string"))
    word_count = regexp_count("text", lit(WORD_PATTERN)).cast("bigint")
    return materialize(
        documents.select("doc_id", "source", word_count.alias("size")), "document-sizes"
    )


def assign_cyclic_weights(
    doc_sizes: DataFrame, pattern: tuple[float, ...] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources in code point order, nulls last."""
    sources = with_global_rank(
        doc_sizes.select("source").distinct(), [asc_nulls_last("source")]
    )
    return sources.select(
        "source", lit(list(pattern))[(col("place") - 1) % len(pattern)].alias("weight")
    )


def mix_sources(
    doc_sizes: DataFrame, weights: DataFrame, config: MixingConfig = MixingConfig()
) -> MixResult:
    """Mix the documents from `compute_document_sizes`, given one `weight` per `source`.

    Targets are proportional to the weights. Any shortfall caused by the `max_epochs` cap is redistributed to the
    other sources by weight. Each source's last block is truncated to meet its target to the nearest word.
    A null source is treated like any other. Sources without a weight and empty documents contribute nothing.
    The mix is deterministic given the data and seed, and is empty for an empty corpus.
    """
    sources = _with_targets(_join_source_weights(doc_sizes, weights), config)
    documents = materialize(
        _with_word_offsets(doc_sizes, sources, config.seed), "source-layout"
    )
    length = least("length", col("words") - col("offset"))
    spans = (
        # Force a sort-merge join: the optimizer sizes the slots from the small sources table and would broadcast them.
        _assign_slots(sources, config)
        .hint("merge")
        .join(_blocks(documents, config.block_words), ["source_no", "block"])
        .filter(length > 0)
        .select(
            "shard",
            "slot",
            "offset",
            "source",
            "epoch",
            "doc_id",
            "size",
            "start",
            length.alias("length"),
        )
    )
    return MixResult(
        documents, sources.select("source", "source_size", "target"), spans
    )


def _source_key() -> Column:
    """Return a null-safe join key for `source`."""
    return coalesce(concat(lit(":"), "source"), lit("")).alias("source_key")


def _join_source_weights(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    source_sizes = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .select("*", _source_key())
    )
    weighted = source_sizes.join(
        weights.select(_source_key(), col("weight").cast("double")),
        "source_key",
        "left",
    )
    numbered = with_global_rank(weighted, [asc("source_key")]).withColumnRenamed(
        "place", "source_no"
    )
    return materialize(
        numbered.withColumn("weight", greatest("weight", lit(0.0))), "sources"
    )


def _with_targets(sources: DataFrame, config: MixingConfig) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit of weight until uncapped sources cover the shortfall."""
    max_words = col("source_size") * config.max_epochs
    level = 0.0
    while True:
        is_capped = col("weight") * level >= max_words
        remaining_words = F.sum("source_size") * config.share - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", least(col("weight") * level, max_words.cast("double"))
            )
        level = next_level


def _with_word_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Order each source's documents randomly and add each one's starting word offset as `position`.

    The running sum is computed within range buckets of that order, so a large source is spread over all tasks.
    """
    bucket_bits = (4 * task_count(doc_sizes.sparkSession)).bit_length()
    sort_key = xxhash64("doc_id", lit(seed))
    bucketed = doc_sizes.select(
        "doc_id",
        "size",
        _source_key(),
        shiftright(sort_key, 64 - bucket_bits).alias("stretch"),
    )
    bucket_offset = F.sum("words").over(
        Window.partitionBy("source_key").orderBy("stretch")
    ) - col("words")
    buckets = bucketed.groupBy("source_key", "stretch").agg(
        F.sum("size").alias("words")
    )
    buckets = join_lookup(
        buckets.withColumn("words_ahead", bucket_offset).drop("words"),
        sources,
        ["source_key"],
    )
    running_total = F.sum("size").over(
        Window.partitionBy("source_key", "stretch").orderBy(sort_key, "doc_id")
    )
    return (
        bucketed.join(buckets, ["source_key", "stretch"])
        .withColumn("position", col("words_ahead") + running_total - col("size"))
        .select(
            "doc_id", "size", "position", "source", "source_no", "source_size", "target"
        )
    )


def _blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Split each document into one span per source `block` that it overlaps."""
    doc_start = col("position")
    doc_end = col("position") + col("size")
    block_start = col("block") * block_words
    span_start = greatest(doc_start, block_start)
    return (
        documents.filter(col("size") > 0)
        .withColumn(
            "block",
            explode(
                sequence(_div(doc_start, block_words), _div(doc_end - 1, block_words))
            ),
        )
        .withColumns(
            {"start": span_start - doc_start, "offset": span_start - block_start}
        )
        .withColumn("length", least(doc_end, block_start + block_words) - span_start)
    )


def _assign_slots(sources: DataFrame, config: MixingConfig) -> DataFrame:
    """Return one row per shard slot, with its assigned `block` and the number of `words` taken from it."""

    def count_blocks(n_words: Column) -> Column:
        return _div(n_words + config.block_words - 1, config.block_words)

    target_words = F.round("target").cast("bigint")
    source_size = col("source_size")
    quota = _div(target_words, source_size) * count_blocks(source_size) + count_blocks(
        target_words % source_size
    )
    quotas = sources.filter(target_words > 0).select(
        "source_no", "source_size", target_words.alias("goal"), quota.alias("quota")
    )
    n_shards = max(
        1,
        math.ceil(
            quotas.agg(zeroifnull(F.sum("quota"))).first()[0] / config.shard_blocks
        ),
    )
    n_series = math.ceil(n_shards / _SHARDS_PER_SERIES)

    # Split each quota evenly across the series. Quotas too small to cover them all start at a random series.
    n_parts = least("quota", lit(n_series))
    part = col("part")
    series_quotas = quotas.withColumn(
        "part", explode(sequence(lit(0), n_parts - 1))
    ).withColumns(
        {
            "series": pmod(
                F.hash("source_no") + _div(part * n_series, n_parts), lit(n_series)
            ).cast("int"),
            "first_draw": _div(col("quota") * part, n_parts),
            "end_draw": _div(col("quota") * (part + 1), n_parts),
        }
    )
    series_length = math.ceil(n_shards / n_series)
    return group_round_robin(series_quotas, "series").applyInArrow(
        lambda group: _fill_series(group, series_length, config), _SLOTS_SCHEMA
    )


def _fill_series(quotas: pa.Table, n_shards: int, config: MixingConfig) -> pa.Table:
    quotas = quotas.sort_by("source_no")
    series_id = quotas["series"][0].as_py()
    rng = np.random.default_rng([config.seed, series_id])
    next_draw = quotas["first_draw"].to_numpy()
    end_draw = quotas["end_draw"].to_numpy()
    shard_tables = []
    for shard in range(n_shards):
        remaining = end_draw - next_draw
        counts = sample_capped_multinomial(
            rng, math.ceil(remaining.sum() / (n_shards - shard)), remaining
        )
        order = rng.permutation(counts.sum())
        sources = quotas.take(np.repeat(np.arange(len(quotas)), counts)[order])
        draws = ranges(next_draw, counts)[order]
        slot_columns = {
            "shard": np.full(len(order), series_id * n_shards + shard),
            "slot": np.arange(len(order)),
        }
        shard_tables.append(
            pa.table(slot_columns | _map_draws_to_blocks(sources, draws, config))
        )
        next_draw = next_draw + counts
    return pa.concat_tables(shard_tables)


def sample_capped_multinomial(
    rng: np.random.Generator, n_slots: int, remaining: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts in proportion to each source's remaining quota, resampling draws that exceed it."""
    counts = np.zeros_like(remaining)
    while n_unfilled := n_slots - counts.sum():
        capacity = remaining - counts
        counts += np.minimum(
            rng.multinomial(n_unfilled, capacity / capacity.sum()), capacity
        )
    return counts


def _map_draws_to_blocks(
    sources: pa.Table, draws: np.ndarray, config: MixingConfig
) -> dict[str, np.ndarray]:
    """Map draw indices to blocks. Each epoch reshuffles a source's full blocks and takes the partial block last."""
    source_no, source_size, target_words = (
        sources[name].to_numpy() for name in ("source_no", "source_size", "goal")
    )
    epoch, position = np.divmod(draws, -(-source_size // config.block_words))
    keys = splitmix64(
        splitmix64(source_no.astype(np.uint64) << 32 | epoch.astype(np.uint64))
        + config.seed
    )
    n_full_blocks = source_size // config.block_words
    block = position.copy()
    is_full = position < n_full_blocks
    block[is_full] = permute(position[is_full], n_full_blocks[is_full], keys[is_full])
    n_words = np.minimum(
        np.minimum(source_size, target_words - epoch * source_size)
        - position * config.block_words,
        config.block_words,
    )
    return {"source_no": source_no, "epoch": epoch, "block": block, "words": n_words}


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of `range(size)` without materializing the permutation.

    A Feistel network permutes the range up to the next power of four, cycle-walking until the result is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                splitmix64(keys[pending] + (right << 8) + round_index) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
