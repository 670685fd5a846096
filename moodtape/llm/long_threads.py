"""Build reply trees for threads that are too long for a single task.

No step collects a whole thread. Joins are keyed on passages or individual messages. Branch positions
are computed within blocks of consecutive messages, and cross-block links are resolved by pointer doubling.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    inline,
    max_by,
    struct,
    when,
    zeroifnull,
)

from moodtape.distributed.ordering import SortOrder, with_row_number
from moodtape.llm.batches import with_arrow_columns
from moodtape.llm.quotes import passages, split_quotes
from moodtape.sources.scratch import materialize

_PASSAGES_SCHEMA = (
    "own string, passages array<struct<passage long, level int, weight int>>"
)


def link_long_threads(
    messages: DataFrame, order: SortOrder, block_messages: int
) -> DataFrame:
    """Return the same rows as ``chat_threads.link_replies`` for threads of any length, ordering messages by ``order``."""
    numbered = with_row_number(messages.distinct(), ["conv_id", *order], "message_id")
    parsed = materialize(
        with_arrow_columns(
            numbered, [col("text")], _PASSAGES_SCHEMA, lambda: _parse_messages
        ).drop("text")
    )

    roots = materialize(
        parsed.groupBy(col("conv_id").alias("thread")).agg(
            F.min("message_id").alias("opener")
        )
    )
    links = parsed.join(roots, col("conv_id").eqNullSafe(col("thread")))
    previous_id = when(col("message_id") > col("opener"), col("message_id") - 1)
    links = materialize(
        links.join(_resolve_quoted_messages(parsed), "message_id", "left").select(
            "message_id",
            "opener",
            coalesce("author", previous_id).alias("replies_to"),
            "quote_level",
        )
    )
    texts = parsed.select(
        "message_id", "conv_id", "turn", "role", col("own").alias("text")
    )
    linked = texts.join(links, "message_id").join(
        _assign_branch_positions(links, block_messages), "message_id"
    )
    relative_ids = {
        name: col(name) - col("opener") + 1
        for name in ("message_id", "replies_to", "branch_id")
    }
    return linked.withColumns(relative_ids).drop("opener")


def _parse_messages(
    texts: pa.Array,
) -> tuple[list[str], list[list[tuple[int, int, int]]]]:
    unquoted_texts, passage_lists = [], []
    for text in texts.to_pylist():
        unquoted, quotes = split_quotes(text)
        blocks = [(0, unquoted), *quotes]
        unquoted_texts.append(unquoted)
        passage_lists.append(
            [
                (key, level, size)
                for level, block in blocks
                for key, size in passages(block).items()
            ]
        )
    return unquoted_texts, passage_lists


def _resolve_quoted_messages(parsed: DataFrame) -> DataFrame:
    """Return the parent message id (``author``) and ``quote_level`` of each message that quotes an earlier one."""
    exploded = parsed.select("message_id", "conv_id", inline("passages"))
    exploded = exploded.withColumn("passage", struct("conv_id", "passage"))
    # Materialize so that AQE can split the skewed partition of a heavily quoted passage.
    origins = materialize(
        exploded.filter(col("level") == 0)
        .groupBy("passage")
        .agg(F.min("message_id").alias("author"))
    )
    matched = (
        exploded.filter(col("level") > 0)
        .join(origins, "passage")
        .filter(col("author") < col("message_id"))
    )
    candidates = matched.groupBy("message_id", "level", "author").agg(
        F.sum("weight").alias("weight")
    )
    priority = struct(-col("level"), "weight", "author")
    agg_exprs = max_by("author", priority).alias("author"), F.min("level").alias(
        "quote_level"
    )
    return candidates.groupBy("message_id").agg(*agg_exprs)


def _assign_branch_positions(links: DataFrame, block_messages: int) -> DataFrame:
    """Return the ``branch_id`` and ``position`` of each message."""
    replies = links.dropna(subset=["replies_to"])
    first_replies = replies.groupBy("replies_to").agg(
        F.min("message_id").alias("message_id")
    )
    chains = links.select("message_id").join(first_replies, "message_id", "left")
    blocks = chains.withColumn(
        "block", floor(col("message_id") / block_messages)
    ).groupBy("block")
    local_chains = materialize(
        blocks.applyInArrow(
            _resolve_block_chains, "message_id long, head long, steps long, before long"
        )
    )

    # If a chain continues from an earlier block, point its head to the chain head in that block and record the distance.
    parents = local_chains.select("message_id", "head", col("steps") + 1).toDF(
        "before", "top", "depth"
    )
    pointers = materialize(
        local_chains.select("head", "before").join(parents, "before").drop("before")
    )
    while not pointers.join(
        pointers.select(col("head").alias("top")), "top", "left_semi"
    ).isEmpty():
        next_hops = pointers.toDF("top", "higher", "further")
        depth = col("depth") + zeroifnull("further")
        doubled = pointers.join(next_hops, "top", "left").select(
            "head", coalesce("higher", "top"), depth
        )
        pointers = materialize(doubled.toDF("head", "top", "depth"))

    position = col("steps") + zeroifnull("depth")
    return local_chains.join(pointers, "head", "left").select(
        "message_id",
        coalesce("top", "head").alias("branch_id"),
        position.alias("position"),
    )


def _resolve_block_chains(block: pa.Table) -> pa.Table:
    """Resolve each message to its chain's ``head`` in the block. ``before`` is a head's parent in an earlier block."""
    block = block.sort_by("message_id")
    ids = block["message_id"].to_numpy()
    parent_ids = block["replies_to"].fill_null(-1).to_numpy()
    has_local_parent = parent_ids >= ids[0]
    heads = np.where(has_local_parent, parent_ids, ids) - ids[0]
    steps = has_local_parent.astype(np.int64)
    while has_local_parent[heads].any():
        heads, steps = heads[heads], steps + steps[heads]
    external_parents = pa.array(parent_ids, mask=has_local_parent | (parent_ids < 0))
    return pa.table(
        {
            "message_id": ids,
            "head": ids[heads],
            "steps": steps,
            "before": external_parents,
        }
    )
