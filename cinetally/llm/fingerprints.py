"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kołcz et al., 2004), in built-in functions.

A term is a lower-cased run of letters and digits, and stands here as its 64-bit hash. The lexicon has the terms
that are neither common nor rare. A signature is the hash of a text's sorted distinct terms within a lexicon.
"""

import math
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    col,
    collect_list,
    concat_ws,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from cinetally.llm.corpus import stores_result, sanitized_text
from cinetally.operators.joins import join_lookup

# Each random lexicon keeps one term in 2**n. An edit spares a signature only if it touches none of its terms,
# so short texts need the large lexicons and long texts the small ones.
SUBSAMPLING_LEVELS = tuple(n for n in range(2, 10) for _ in range(4))

_SEPARATOR = ":"


@stores_result
def learn_lexicon(
    docs: DataFrame, min_idf: float = math.log(10), max_idf: float = math.log(5000)
) -> DataFrame:
    """Each `term` whose inverse document frequency, ln(rows / rows with the term), lies in the band.

    Every row counts, repeats and empty texts too. A term of a single row is never too common. However large the
    corpus, the lexicon has at most exp(`max_idf`) times as many terms as an average text.
    """
    rows = docs.count()
    frequencies = docs.select(_terms()).groupBy("term").count()
    in_band = col("count").between(
        rows / math.exp(max_idf), max(1.0, rows / math.exp(min_idf))
    )
    return frequencies.filter(in_band & col("term").isNotNull()).select("term")


def fingerprint_texts(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    thinnings: Sequence[int] = SUBSAMPLING_LEVELS,
    seed: int = 0,
    carried: Sequence[str] = (),
) -> DataFrame:
    """The `keys` of each text with its `fingerprint`: hexadecimal signatures between colons.

    The first signature uses the whole lexicon, and each other a random part of it. A signature without terms is
    left empty, but for the first, which then hashes the text itself; so a text without any lexicon term, such as
    a null or empty one, resembles only its copies. Equal texts have equal fingerprints. Rows that are equal in keys
    and text give one row, null keys included. Input that is partitioned by some of the keys is not shuffled.

    A task sorts the keys once for each lexicon term of a text, so they should be narrow. Columns that follow from
    the keys and the text can be `carried` into the result instead, and are then held only once per text.
    """
    rows = docs.select(
        *keys, *carried, "text", xxhash64(sanitized_text()).alias("_text_hash")
    )
    is_first = zeroifnull("_place") == 0
    term_rows = rows.select(*keys, *carried, "_text_hash", _terms()).withColumns(
        {"_is_first": is_first} | {name: when(is_first, col(name)) for name in carried}
    )
    known = lexicon.select("term", col("term").alias("_known"))
    selected = (
        join_lookup(term_rows, known, ["term"], "left")
        # The first row stands for its text, which may have no lexicon term at all.
        .filter(col("_is_first") | col("_known").isNotNull())
        .groupBy(*keys, "_text_hash")
        .agg(
            sort_array(collect_list("_known")).alias("_terms"),
            *(F.first(name, ignorenulls=True).alias(name) for name in carried),
        )
    )
    terms = col("_terms")
    choices = random.Random(seed)
    subsets = array(
        *(_sample_terms(terms, thinning, choices) for thinning in thinnings)
    )
    first = F.hex(when(size(terms) > 0, xxhash64(terms)).otherwise(col("_text_hash")))
    others = transform(
        subsets,
        lambda subset: when(size(subset) > 0, F.hex(xxhash64(subset))).otherwise(""),
    )
    return selected.select(
        *keys, *carried, concat_ws(_SEPARATOR, first, others).alias("fingerprint")
    )


def likeness(fingerprint: Column | str, other: Column | str) -> Column:
    """From 0 to 1: the share of equal signatures among the lexicons in which either text has a term."""
    signatures = split(fingerprint, _SEPARATOR), split(other, _SEPARATOR)
    agreements = array_compact(
        zip_with(*signatures, lambda a, b: when((a != "") | (b != ""), a == b))
    )
    return size(array_remove(agreements, False)) / size(agreements)


def _terms() -> Column:
    """One row per distinct `term` of a text with its `_place` among them, or one row of nulls if it has none."""
    words = regexp_extract_all(lower(sanitized_text()), lit(r"[\p{L}\p{N}]+"), 0)
    terms = array_distinct(transform(words, lambda word: xxhash64(word)))
    return posexplode_outer(terms).alias("_place", "term")


def _sample_terms(terms: Column, thinning: int, choices: random.Random) -> Column:
    """The terms in which some randomly chosen bits have randomly chosen values."""
    mask = sum(1 << bit for bit in choices.sample(range(63), thinning))
    pattern = choices.getrandbits(63) & mask
    return F.filter(terms, lambda term: term.bitwiseAND(mask) == pattern)
