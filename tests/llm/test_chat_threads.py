"""All messages and names in these tests are synthetic."""

import random
import textwrap

import pytest

from moodtape.llm.batches import BLOCK_BYTES
from moodtape.llm.chat_threads import build_chats, format_chats, link_replies
from moodtape.llm.quotes import passages, split_quotes
from moodtape.sources.scratch import create_small_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, prose

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def quoted(text):
    return textwrap.indent(text, "> ", lambda line: True)


def collect_by_thread(df, key_column):
    rows = df.toArrow().to_pylist()
    rows_by_key = {(row["conv_id"], row[key_column]): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_split_quotes_handles_nesting_attributions_and_inline_replies():
    text = "On Monday, Kim wrote:\n\n> Lee schrieb:\n> > first\n>> second\n> third\n"
    text += "answer one\n> fourth\n\nI wrote:\nthis"
    assert split_quotes(text) == (
        "answer one\nI wrote:\nthis",
        [(2, " first\n second"), (1, " third"), (1, " fourth")],
    )
    assert split_quotes(" a > b\n") == (" a > b\n", [])


def test_passages_ignore_line_wrapping_and_case():
    original = passages("The first sentence is rather long. And the second follows it.")
    wrapped = passages(
        " the first sentence\n is RATHER long.  And the\n second follows it"
    )
    assert len(original.keys() & wrapped.keys()) == 2
    assert passages("ok.") == {}
    assert (
        passages("« Déjà vu », dit-elle — à_demi")
        == passages("déjà vu dit elle à demi")
        != {}
    )


def test_links_and_formats_example_thread(spark):
    question = "How do I sort a list?"
    answer = "Call the sorted function."
    rows = [
        (1, 0, "user", question),
        (1, 1, "assistant", f"{quoted(question)}\n{answer}"),
        (
            1,
            2,
            "assistant",
            f"Use a heap instead.\n\nKim wrote:\n{quoted(question.upper())}",
        ),
        (1, 3, "user", quoted(f"{quoted(question)}\n{answer}") + "\nThanks!"),
        (1, 4, None, "Nothing quoted <|im_end|> here."),
        (2, 0, "user", f"{quoted(question)}\nAnother thread."),
    ]
    chats = collect_by_thread(
        format_chats(
            link_replies(
                create_small_dataframe(spark, MESSAGES_SCHEMA, rows + rows[:2])
            )
        ),
        "branch_id",
    )
    branches = {
        branch_key: (chat["replies_to"], chat["turns"])
        for branch_key, chat in chats.items()
    }
    assert branches == {
        (1, 1): (None, [0, 1, 3, 4]),
        (1, 3): (1, [2]),
        (2, 1): (None, [0]),
    }
    assert chats[1, 1]["text"] == (
        "<|im_start|>user\nHow do I sort a list?<|im_end|>\n"
        "<|im_start|>assistant\nCall the sorted function.<|im_end|>\n"
        "<|im_start|>user\nThanks!<|im_end|>\n"
        "<|im_start|>unknown\nNothing quoted < |im_end|> here.<|im_end|>\n"
    )
    assert (
        chats[1, 3]["text"] == "<|im_start|>assistant\nUse a heap instead.<|im_end|>\n"
    )


@pytest.mark.parametrize("block_messages", [10_000, 7])
def test_reconstructs_random_reply_tree_from_quotes(spark, block_messages):
    rng = random.Random(4)
    parents = [
        None,
        *(
            turn - 1 if rng.random() < 0.9 else rng.randrange(turn)
            for turn in range(1, 120)
        ),
    ]
    bodies = [prose(turn, 25) for turn in range(120)]
    rows = [(7, 0, "user", bodies[0])]
    branch_positions = {0: (0, 0)}
    for turn, parent in list(enumerate(parents))[1:]:
        nested_quote = (
            "" if parents[parent] is None else quoted(bodies[parents[parent]]) + "\n"
        )
        rows.append(
            (
                7,
                turn,
                "user",
                f"{quoted(nested_quote + textwrap.fill(bodies[parent], 30))}\n{bodies[turn]}",
            )
        )
        branch_positions[turn] = (
            (branch_positions[parent][0], branch_positions[parent][1] + 1)
            if parents.index(parent) == turn
            else (turn, 0)
        )

    linked_df = link_replies(
        create_small_dataframe(spark, MESSAGES_SCHEMA, rng.sample(rows, len(rows))),
        block_messages,
    )
    for turn, row in collect_by_id(linked_df, "turn").items():
        assert (row["message_id"], row["text"]) == (turn + 1, bodies[turn])
        assert (row["replies_to"], row["quote_level"]) == (
            (parents[turn] + 1, 1) if turn else (None, None)
        )
        assert (row["branch_id"] - 1, row["position"]) == branch_positions[turn]
    parts = [
        chat.turns for chat in format_chats(linked_df, messages_per_chat=5).collect()
    ]
    assert (
        sorted(turn for part in parts for turn in part) == list(range(120))
        and max(map(len, parts)) == 5
    )


def test_handles_nulls_tied_turns_and_unmatched_quotes(spark):
    rows = [(None, None, None, None)]
    rows += [
        (None, 1, "b", "> quoted before it is said"),
        (None, 1, "a", "> never said at all\nhm"),
    ]
    rows += [(None, 2, "a", "quoted before it is said")]
    rows += [
        (5, turn, "user", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, prose(1, 50_000)])
    ]
    results = collect_by_thread(
        link_replies(create_small_dataframe(spark, MESSAGES_SCHEMA, rows)), "message_id"
    )
    null_conv_rows = [results[None, message_id] for message_id in range(1, 5)]
    edge_case_rows = [results[5, i + 1] for i in range(len(rows) - 4)]
    assert [row["text"] for row in null_conv_rows] == [
        "hm",
        "",
        "quoted before it is said",
        "",
    ]
    assert [row["replies_to"] for row in null_conv_rows + edge_case_rows] == [
        None,
        1,
        2,
        3,
        None,
        *range(1, len(edge_case_rows)),
    ]
    assert [row["text"] for row in edge_case_rows] == [row[3] or "" for row in rows[4:]]
    assert all(row["quote_level"] is None for row in results.values())


def test_reply_links_are_independent_of_block_size(spark):
    rng = random.Random(9)
    lines = [f"This is sentence {i:03}." for i in range(150)]

    def make_message(conv_id):
        text = "\n".join(
            "> " * rng.choice([0, 1, 1, 2, 3]) + rng.choice(lines)
            for _ in range(rng.randrange(7))
        )
        return (
            conv_id,
            rng.choice([None, *range(30)]),
            rng.choice(["a", "b", None]),
            text or None,
        )

    thread_sizes = {None: 90, 1: 150, 2: 40, 3: 12, 4: 1, 5: 9}
    rows = [
        make_message(conv_id)
        for conv_id, size in thread_sizes.items()
        for _ in range(size)
    ]
    rows += [(1, 3, "a", text) for text in EDGE_CASE_TEXTS]
    messages_df = create_small_dataframe(
        spark, MESSAGES_SCHEMA, rows + rng.sample(rows, 30)
    ).repartition(3)

    unsplit_df = link_replies(messages_df)
    split_df = link_replies(messages_df, block_messages=25)
    assert unsplit_df.dtypes == split_df.dtypes
    results = collect_by_thread(unsplit_df, "message_id")
    assert results == collect_by_thread(split_df, "message_id")
    assert {row["quote_level"] for row in results.values()} == {None, 1, 2, 3}


def test_links_replies_across_batch_boundaries(spark):
    bodies = [prose(turn, 60_000) for turn in range(5)]
    rows = [
        (1, turn, "user", f"{quoted(bodies[0]) if turn else ''}\n{text}")
        for turn, text in enumerate(bodies)
    ]
    assert sum(len(row[3]) for row in rows) > 2 * BLOCK_BYTES
    results = collect_by_id(
        link_replies(create_small_dataframe(spark, MESSAGES_SCHEMA, rows)), "turn"
    )
    assert [results[turn]["replies_to"] for turn in range(5)] == [None, 1, 1, 1, 1]


@pytest.mark.parametrize("block_messages", [10_000, 50])
def test_build_chats_matches_linking_then_formatting(
    spark, many_partitions, block_messages
):
    rng = random.Random(3)

    def make_message(conv_id, turn):
        parent_text = prose(turn - rng.choice([1, 1, 1, 4]), 9)
        return (
            conv_id,
            turn,
            rng.choice(["a", None]),
            f"{quoted(parent_text)}\n{prose(turn, 9)}",
        )

    thread_sizes = {None: 30, 1: 60, 2: 1} | dict.fromkeys(range(3, 25), 7)
    rows = [
        make_message(conv_id, turn)
        for conv_id, size in thread_sizes.items()
        for turn in range(4, 4 + size)
    ]
    rows += [(2, None, None, text) for text in EDGE_CASE_TEXTS]
    messages_df = create_small_dataframe(
        spark, MESSAGES_SCHEMA, rows + rows[:5]
    ).selectExpr("*", "0 AS part", "'x' AS message")

    direct_df = build_chats(messages_df, 6, block_messages)
    two_step_df = format_chats(link_replies(messages_df), 6)
    assert direct_df.dtypes == two_step_df.dtypes
    chats = sorted(direct_df.collect(), key=repr)
    assert chats == sorted(two_step_df.collect(), key=repr)
    assert {len(chat.turns) for chat in chats} == set(range(1, 7)) and any(
        chat.part for chat in chats
    )
    assert build_chats(messages_df.filter("false")).collect() == []


def test_short_threads_need_one_shuffle_unless_formatted_separately(spark):
    messages_df = create_small_dataframe(
        spark, MESSAGES_SCHEMA, [(1, 0, "user", "Hello."), (2, 0, "user", "Hello.")]
    )
    linked_df = link_replies(messages_df)
    dfs = (build_chats(messages_df), linked_df, format_chats(linked_df))
    assert [
        df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        for df in dfs
    ] == [1, 1, 2]
