"""What the operators have in common on the Spark side: their input, their groups of work and their scratch space."""

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from cinetally.operators.ranking import top_n_per_group
from cinetally.session import task_count, with_default_conf
from cinetally.workspace import new_scratch_path, temporary_scratch

# Words are separated by ASCII white space only.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_DISK_CONF = {
    # Once a step is stored as a table, nothing reads its shuffle files again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitized_text() -> Column:
    """The `text` column, empty where it is null, with U+FFFD in place of bytes that are not UTF-8."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def select_texts(docs: DataFrame, *more: Column | str) -> DataFrame:
    """Every row as `doc_id`, `text` and the further columns asked for."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitized_text(), *more
    )


def select_texts_with_unique_ids(docs: DataFrame, *more: Column | str) -> DataFrame:
    """Like `texts`, for operators whose results refer to documents by id; see `one_row_per_id`."""
    return deduplicate_by_id(select_texts(docs, *more))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """The rows that have a `doc_id`; of those that share one, the row with the greatest text.

    Only the ids are shuffled to find out whether there is anything to choose.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return docs
    wrapped = docs.select("doc_id", struct("*").alias("row"))
    return top_n_per_group(
        wrapped, ["doc_id"], [desc("row.text"), xxhash64(to_json("row"))], 1
    ).select("row.*")


def count_text_bytes(docs: DataFrame) -> int:
    """The size of all texts in UTF-8, plus a little per row so that empty texts count too. Computed now."""
    return docs.agg(zeroifnull(F.sum(octet_length("text") + 16))).first()[0]


def hash_bucket(groups: int | Column, *keys: Column | str) -> Column:
    """A number below `groups` that looks random but follows from the keys, so a repeated task agrees with itself."""
    return pmod(xxhash64(*keys), lit(groups)).cast("int")


def group_round_robin(rows: DataFrame, group: str) -> GroupedData:
    """`rows` grouped by a running number. The groups go to the tasks in turn, which is more even than a hash."""
    return rows.repartitionById(task_count(rows.sparkSession), group).groupBy(group)


def with_salted_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    **totals: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """`rows` with aggregates over their groups, each given as `name=(function, column)`.

    This is a window over `keys` that never brings a group together: rows are salted by `doc_id`, and only
    one subtotal per salt meets the others. The functions must therefore merge their own results, as sum and
    min do. Keys must not be null.
    """
    salted = rows.withColumn(
        "_salt", hash_bucket(task_count(rows.sparkSession), "doc_id")
    )
    subtotals = salted.groupBy(*keys, "_salt").agg(
        *(merge(of).alias(name) for name, (merge, of) in totals.items())
    )
    group = Window.partitionBy(*keys)
    merged = subtotals.withColumns(
        {name: merge(name).over(group) for name, (merge, _) in totals.items()}
    )
    return salted.join(merged, [*keys, "_salt"]).drop("_salt")


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator run at once, keep its result as a table, and remove the scratch tables that it made."""

    @functools.wraps(operator)
    def run(rows: DataFrame, *arguments: object, **options: object) -> DataFrame:
        spark = rows.sparkSession
        folder = new_scratch_path(spark, operator.__name__.strip("_"))
        with temporary_scratch(spark), with_default_conf(spark, _LOW_DISK_CONF):
            result = operator(rows, *arguments, **options)
            result.write.parquet(folder)
        return spark.read.schema(result.schema).parquet(folder)

    return run
