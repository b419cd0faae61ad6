"""Convert reply trees into training conversations, one for each of a tree's top-ranked root-to-leaf paths.

Each self-join doubles the distance to a message's known ancestor (pointer jumping), so depth d takes log2(d) joins.
The joins carry only ids and sums. Once the leaves are ranked, the same jump tables are applied, longest jump first,
to list the messages on the selected paths.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    inline,
    length,
    lit,
    nullifzero,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from cinetally.llm import chat_template
from cinetally.llm.corpus import stores_result, sanitized_text
from cinetally.operators.joins import join_salted
from cinetally.operators.ranking import top_n_per_group
from cinetally.workspace import materialize

_MESSAGE_KEYS = ["conv_id", "message_id"]
_PATH_COLUMNS = ["conv_id", "branch", "leaf_id", "score"]


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into messages that each reply to the previous one.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by role, then text.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), asc_nulls_last("role"), "text"
    )
    sanitized = turns.select("conv_id", "turn", "role", sanitized_text())
    numbered = sanitized.withColumn("message_id", row_number().over(turn_window))
    parent = nullifzero(col("message_id") - 1)
    return numbered.select(
        *_MESSAGE_KEYS,
        parent.alias("parent_id"),
        "role",
        "text",
        lit(0.0).alias("score"),
    )


@stores_result
def format_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the top `branches` paths of each conversation, formatted with `chat_template`.

    A message has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Paths are ranked by mean score;
    ties go to the longer path, then the smaller leaf id. The result has `conv_id`, a one-based `branch`, `leaf_id`,
    `score`, `text` and `loss_spans`: the zero-based `start` and the `length`, in code points, of each assistant text.

    A null text or role is treated as empty and a null score as 0. A message with a null or missing parent is a root.
    Rows with the same ids are deduplicated, keeping the highest score. Messages with null ids, and those whose
    ancestors form a cycle, are excluded from all paths. Empty input returns an empty result.
    """
    messages = materialize(_deduplicate_messages(messages), "messages")
    rooted, jump_tables = _build_jump_tables(messages)
    parents = messages.select(
        "conv_id", col("parent_id").alias("message_id")
    ).distinct()
    leaves = rooted.join(parents, _MESSAGE_KEYS, "left_anti").withColumns(
        {"leaf_id": col("message_id"), "score": col("total") / col("depth")}
    )
    top_leaves = top_n_per_group(
        leaves, ["conv_id"], [desc("score"), desc("depth"), asc("leaf_id")], branches
    )
    path_nodes = _expand_leaf_paths(
        top_leaves.withColumnRenamed("place", "branch").select(
            *_PATH_COLUMNS, "message_id", "depth"
        ),
        jump_tables,
    )
    return _format_conversations(
        path_nodes.join(messages.select(*_MESSAGE_KEYS, "role", "text"), _MESSAGE_KEYS)
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    role = coalesce(col("role").cast("string"), lit("")).alias("role")
    score = zeroifnull(col("score").cast("double")).alias("score")
    sanitized = messages.select(
        *_MESSAGE_KEYS, "parent_id", role, sanitized_text(), score
    ).dropna(subset=_MESSAGE_KEYS)
    return top_n_per_group(
        sanitized,
        _MESSAGE_KEYS,
        [desc("score"), *map(asc, ("parent_id", "role", "text"))],
        1,
    ).drop("place")


def _build_jump_tables(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the rooted messages, with their one-based `depth` and `total` score from the root, and the jump tables.

    Jump table k maps each sufficiently deep message to its `ancestor` 2**k levels up.
    """
    frontier = messages.select(
        *_MESSAGE_KEYS,
        col("parent_id").alias("ancestor"),
        lit(1).alias("depth"),
        col("score").alias("total"),
    )
    is_rooted = col("ancestor").isNull()
    rooted = [frontier.filter(is_rooted)]
    jump_tables = []
    previous_count = None
    # If an iteration resolves no message to its root, only messages in or below a cycle remain.
    while (unresolved_count := frontier.filter(~is_rooted).count()) not in (
        0,
        previous_count,
    ):
        jump_tables.append(frontier.filter(~is_rooted))
        ancestors = reduce(DataFrame.unionByName, rooted, jump_tables[-1]).select(
            "conv_id",
            col("message_id").alias("ancestor"),
            struct("ancestor", "depth", "total").alias("above"),
        )
        sums = [
            (col(name) + zeroifnull(f"above.{name}")).alias(name)
            for name in ("depth", "total")
        ]
        joined = join_salted(
            jump_tables[-1], ancestors, ["conv_id", "ancestor"], "left"
        )
        frontier = materialize(
            joined.select(*_MESSAGE_KEYS, "above.ancestor", *sums), "reply-jumps"
        )
        rooted.append(frontier.filter(is_rooted))
        previous_count = unresolved_count
    return reduce(DataFrame.unionByName, rooted), jump_tables


def _expand_leaf_paths(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Return every `message_id` and `depth` on each leaf's path. Each jump table bisects the remaining gaps."""
    path_nodes = leaves
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        ancestor_node = struct(
            col("ancestor").alias("message_id"),
            (col("depth") - 2**level).alias("depth"),
        )
        path_nodes = (
            path_nodes.join(
                jump_table.select(*_MESSAGE_KEYS, "ancestor"), _MESSAGE_KEYS, "left"
            )
            .select(
                *_PATH_COLUMNS,
                inline(array(struct("message_id", "depth"), ancestor_node)),
            )
            .filter(col("depth") > 0)
        )
    return path_nodes


def _format_conversations(path_nodes: DataFrame) -> DataFrame:
    role = col("role")
    body = col("body")
    opener = col("opener")
    turn = concat(opener, body, chat_template.closing_delimiter(role))
    cumulative_length = F.sum(length("turn")).over(
        Window.partitionBy("conv_id", "branch").orderBy("depth")
    )
    start = (
        len(chat_template.BOS_TOKEN)
        + cumulative_length
        - length("turn")
        + length(opener)
    )
    span = struct(start.alias("start"), length(body).cast("bigint").alias("length"))
    turns = sort_array(collect_list(struct("depth", "turn")))["turn"]
    return (
        path_nodes.withColumns(
            {
                "body": chat_template.escape(col("text")),
                "opener": chat_template.opener(role),
            }
        )
        .withColumn("turn", turn)
        .withColumn("span", when(role == chat_template.ASSISTANT, span))
        .groupBy(*_PATH_COLUMNS)
        .agg(
            concat_ws("", lit(chat_template.BOS_TOKEN), turns).alias("text"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )
