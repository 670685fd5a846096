"""Convert threads of messages that quote each other into chat conversations, in reply order with quotes removed.

Quoted passages are joined to their source messages by hash to build a reply tree for each thread. The
tree is then split into *branches*: the first reply to a message continues its branch, and every other
reply starts a new one. Each message therefore appears once, directly after its parent within a branch.

Neither the join nor a chat crosses threads, so a single shuffle by thread is enough. Threads with more
than ``BLOCK_MESSAGES`` messages would cause skew, so ``long_threads`` distributes their joins across tasks.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    dense_rank,
    floor,
    lit,
    rank,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from moodtape.distributed.ordering import SortOrder
from moodtape.distributed.partitions import spread
from moodtape.llm.batches import with_arrow_columns
from moodtape.llm.columns import sanitize_utf8
from moodtape.llm.long_threads import link_long_threads
from moodtape.llm.quotes import passages, split_quotes
from moodtape.sources.scratch import materialize

BLOCK_MESSAGES = 10_000
MESSAGES_PER_CHAT = 64

_CHAT_KEYS = ["conv_id", "branch_id", "part"]
_LINKED_SCHEMA = (
    "text string, replies_to long, quote_level int, branch_id long, position long"
)


def build_chats(
    messages: DataFrame,
    messages_per_chat: int = MESSAGES_PER_CHAT,
    block_messages: int = BLOCK_MESSAGES,
) -> DataFrame:
    """Return the same rows as ``format_chats(link_replies(messages))``. See those functions for edge cases.

    The task that links a thread also formats its chats, so the texts are shuffled once instead of twice.
    """
    short_df, long_df = _link_threads(messages, block_messages)
    sorted_df = _format_messages(short_df, messages_per_chat).sortWithinPartitions(
        "conv_id", "branch_id", "message.position"
    )
    schema = sorted_df.select(*_CHAT_KEYS, array("message").alias("messages")).schema
    chats = _concat_chat_messages(
        sorted_df.mapInArrow(
            partial(_group_chat_batches, messages_per_chat=messages_per_chat), schema
        )
    )
    return (
        chats
        if long_df is None
        else chats.unionByName(format_chats(long_df, messages_per_chat))
    )


def link_replies(
    messages: DataFrame, block_messages: int = BLOCK_MESSAGES
) -> DataFrame:
    """Return each distinct message (``conv_id``, ``turn``, ``role``, ``text``) with its position in the reply tree.

    Quotes are removed from ``text``. ``message_id`` numbers each thread's messages by turn, starting at 1.
    ``replies_to`` is the earlier message in the thread that is quoted at the shallowest ``quote_level``;
    ties are broken by longest quoted length, then by latest message. A passage is attributed to the
    first message that wrote it. If no quote can be matched, ``quote_level`` is null and ``replies_to`` is
    the previous message, or null for the first one. ``branch_id`` is the id of the branch's first message,
    and ``position`` is the zero-based index within the branch. Threads with more than ``block_messages``
    rows are distributed across tasks, which does not affect the result.

    Rows are deduplicated, and null text is treated as empty. Messages with a null ``conv_id`` form one
    thread. Null ``turn`` values sort last, and ties on turn are broken by role and a hash of the text.
    Long texts are not truncated, other columns are ignored, and empty input produces empty output.
    """
    short_df, long_df = _link_threads(messages, block_messages)
    return short_df if long_df is None else short_df.unionByName(long_df)


def format_chats(
    linked_df: DataFrame, messages_per_chat: int = MESSAGES_PER_CHAT
) -> DataFrame:
    """Format each branch from ``link_replies`` as ChatML ``text``, splitting long ones by zero-based ``part``.

    Also returns ``conv_id``, ``branch_id``, the ordered ``message_ids`` and ``turns``, and the first
    message's ``replies_to``. Null roles become "unknown" and empty messages are kept. ChatML special
    tokens inside a role or text are escaped with a space to prevent turn injection.
    """
    chats = _format_messages(linked_df, messages_per_chat).groupBy(_CHAT_KEYS)
    return _concat_chat_messages(
        chats.agg(sort_array(collect_list("message")).alias("messages"))
    )


def _format_messages(linked_df: DataFrame, messages_per_chat: int) -> DataFrame:
    """Return the chat key columns and a ``message`` struct with the ChatML text of each message."""
    role = coalesce(regexp_replace("role", r"\s+", " "), lit("unknown"))
    content = regexp_replace(
        concat(role, lit("\n"), "text"), r"<(?=\|im_(start|end)\|>)", "< "
    )
    chatml = concat(lit("<|im_start|>"), content, lit("<|im_end|>\n"))
    message = struct(
        "position", "message_id", "turn", "replies_to", chatml.alias("written")
    )
    parts_df = linked_df.withColumn("part", floor(col("position") / messages_per_chat))
    return parts_df.select(*_CHAT_KEYS, message.alias("message"))


def _concat_chat_messages(chats: DataFrame) -> DataFrame:
    return chats.select(
        *_CHAT_KEYS,
        col("messages")[0]["replies_to"].alias("replies_to"),
        col("messages.message_id").alias("message_ids"),
        col("messages.turn").alias("turns"),
        array_join("messages.written", "").alias("text"),
    )


def _group_chat_batches(
    batches: Iterator[pa.RecordBatch], messages_per_chat: int
) -> Iterator[pa.RecordBatch]:
    """Group complete, sorted branches into one row per chat. A batch's last chat is buffered, as it may continue."""

    def group_messages(rows: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        messages = pa.ListArray.from_arrays(offsets.astype(np.int32), rows["message"])
        return (
            rows.select(_CHAT_KEYS)
            .take(offsets[:-1])
            .append_column("messages", messages)
        )

    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        starts = np.flatnonzero(
            pending["message"].field("position").to_numpy() % messages_per_chat == 0
        )
        if len(starts) > 1:
            yield group_messages(pending, starts)
            pending = pending[starts[-1] :]
    if pending:
        yield group_messages(pending, np.array([0, len(pending)]))


def _link_threads(
    messages: DataFrame, block_messages: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return linked messages for short threads (each within one partition) and long threads (``None`` if absent)."""
    messages = messages.select(
        "conv_id", "turn", "role", sanitize_utf8("text").alias("text")
    )
    order = [col("turn").asc_nulls_last(), "role", xxhash64("text")]
    thread_sizes = messages.groupBy(col("conv_id").alias("thread")).count()
    oversized_threads = materialize(thread_sizes.filter(col("count") > block_messages))
    if oversized_threads.isEmpty():
        return _link_short_threads(messages, order), None

    same_thread = col("conv_id").eqNullSafe(col("thread"))
    short_df, long_df = (
        messages.join(oversized_threads, same_thread, how)
        for how in ("left_anti", "left_semi")
    )
    return _link_short_threads(short_df, order), link_long_threads(
        long_df, order, block_messages
    )


def _link_short_threads(messages: DataFrame, order: SortOrder) -> DataFrame:
    window = Window.partitionBy("conv_id").orderBy(*order, "text")
    message_id = dense_rank().over(window).cast("long")
    is_duplicate = row_number().over(window) > rank().over(window)
    numbered_df = spread(messages, "conv_id").select(
        message_id.alias("message_id"), "*", is_duplicate.alias("is_repeat")
    )
    deduplicated_df = numbered_df.filter(~col("is_repeat")).drop("is_repeat")
    return with_arrow_columns(
        deduplicated_df, [col("text"), col("message_id")], _LINKED_SCHEMA, _ReplyLinker
    )


class _ReplyLinker:
    """Streaming hash join over sorted threads: each message probes with its quotes, then inserts its own passages.

    Only the current thread's hashes are kept in memory; no text is retained.
    """

    def __init__(self):
        self._start_thread()

    def __call__(self, texts: pa.Array, message_ids: pa.Array) -> list[tuple]:
        return list(
            zip(
                *map(self._add, texts.to_pylist(), message_ids.to_pylist()), strict=True
            )
        )

    def _start_thread(self) -> None:
        self._authors: dict[int, int] = {}
        self._next_places: dict[int, tuple[int, int]] = {}
        self._latest = 0

    def _add(self, text: str, message_id: int) -> tuple:
        if message_id == 1:
            self._start_thread()
        if message_id != self._latest + 1:
            raise RuntimeError(
                f"message {message_id} of a thread came after message {self._latest}"
            )
        unquoted_text, quotes = split_quotes(text)
        parent_id, level = self._quoted_message(quotes) or (self._latest or None, None)
        branch_id, position = self._next_places.pop(parent_id, (message_id, 0))

        for passage_hash in passages(unquoted_text):
            self._authors.setdefault(passage_hash, message_id)
        self._next_places[message_id], self._latest = (
            branch_id,
            position + 1,
        ), message_id
        return unquoted_text, parent_id, level, branch_id, position

    def _quoted_message(self, quotes: list[tuple[int, str]]) -> tuple[int, int] | None:
        """Return the id and quote level of the best-matching quoted message, or ``None`` if nothing matches."""
        weights: Counter[tuple[int, int]] = Counter()
        for level, quote in quotes:
            for passage_hash, size in passages(quote).items():
                if passage_hash in self._authors:
                    weights[self._authors[passage_hash], level] += size
        return max(
            weights,
            key=lambda candidate: (-candidate[1], weights[candidate], candidate[0]),
            default=None,
        )
