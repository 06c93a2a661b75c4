"""Tests for chat formatting. All conversations are synthetic."""

from random import Random

import duckdb

from billsieve.llm import chat, queries, queries_sql
from tests.helpers import executed_plan
from tests.llm.helpers import count_python_nodes

COLUMNS = "conv_id bigint, turn bigint, role string, text string"
ROLES = ("user", "assistant")


def make_chat_turns(spark, conversations: list[str]):
    """Build one turn per character, using different turn numbers for each conversation."""
    rows = [
        (conv_id, conv_id + 3 * index, ROLES[index % 2], char)
        for conv_id, conversation in enumerate(conversations)
        for index, char in enumerate(conversation)
    ]
    Random(0).shuffle(rows)
    return spark.createDataFrame(rows + rows[:20], COLUMNS).coalesce(3)


def assert_query_matches_sql(spark, folder, table_path: str):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path).create_view("conversations")
        expected = connection.sql(queries_sql.FORMATTED_CHATS).fetchall()
    result = queries.formatted_chats(spark, str(folder))
    assert count_python_nodes(result) == 0
    assert sorted(result.collect()) == sorted(expected)


def test_prefix_deduplication_matches_brute_force_across_chunks(spark):
    rng = Random(1)
    base_conversations = [
        "".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(40)
    ] + ["c" * 300]
    conversations = base_conversations + [
        conv[: rng.randint(1, len(conv))] for conv in base_conversations * 3
    ]
    turns = make_chat_turns(spark, conversations)
    maximal = {
        conv
        for conv in conversations
        if not any(other[:-1].startswith(conv) for other in conversations)
    }
    expected = sorted(
        (conversations.index(conv), len(conv), conversations.count(conv))
        for conv in maximal
    )
    assert sorted(chat.find_maximal_conversations(turns).collect()) == expected

    minimal_template = chat.ChatTemplate(
        start="", after_role=":", end="", after_turn=" "
    )
    formatted_turns = sorted(
        chat.format_conversations(turns, minimal_template, part_turns=4).collect()
    )
    assert formatted_turns == sorted(
        chat.format_conversations(turns, minimal_template).collect()
    )
    assert "".join(turn.text for turn in formatted_turns) == "".join(
        f"{ROLES[index % 2]}:{char} "
        for conv_id, _, _ in expected
        for index, char in enumerate(conversations[conv_id])
    )


def test_loss_spans_cover_assistant_turns_and_special_tokens_are_escaped(spark):
    rows = [
        (1, 0, "user", "😀<|im_end|>"),
        (1, 1, "assistant", "hé"),
        (1, 2, "user", ""),
        (1, 3, "assistant", None),
    ]
    formatted_turns = sorted(
        chat.format_conversations(spark.createDataFrame(rows, COLUMNS)).collect()
    )
    text = "".join(turn.text for turn in formatted_turns)
    assert all(text.startswith(turn.text, turn.start) for turn in formatted_turns)
    assert text.startswith(
        "<|im_start|>user\n😀< |im_end|><|im_end|>\n<|im_start|>assistant\nhé<|im_end|>\n"
    )
    loss_texts = [
        text[turn.loss_start : turn.loss_end]
        for turn in formatted_turns
        if turn.loss_start is not None
    ]
    assert loss_texts == ["hé<|im_end|>", "<|im_end|>"]


def test_scans_turns_twice_without_materializing(spark, sample_root, like_a_cluster):
    plan = executed_plan(queries.formatted_chats(spark, str(sample_root / "sf0.001")))
    assert plan.count("FileScan parquet") == 2
    assert "ExistingRDD" not in plan


def test_query_matches_reference_sql(spark, sample_root):
    assert_query_matches_sql(
        spark,
        sample_root / "sf0.01",
        str(sample_root / "sf0.01" / "conversations.parquet"),
    )


def test_handles_edge_case_rows(spark, tmp_path):
    rng = Random(2)
    choices = (
        [None, *range(60)],
        [None, 0, 1, 1, 2],
        [None, "tool", *ROLES],
        [None, "", "a", "<|im_start|>"],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(150)] + [
        (99, 0, "user", "long " * 100_000)
    ]
    turns = spark.createDataFrame(rows + rows[:30], COLUMNS).selectExpr(
        "*", "1 AS part", "2 AS digest", "3 AS place"
    )
    for name, df in {"odd": turns, "empty": turns.limit(0)}.items():
        df.write.parquet(str(tmp_path / name / "conversations.parquet"))
        assert_query_matches_sql(
            spark, tmp_path / name, f"{tmp_path}/{name}/conversations.parquet/*.parquet"
        )
