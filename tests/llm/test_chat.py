"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from terrace.errors import TerraceError
from terrace.llm.chat import ChatFormatter, ChatTemplate
from terrace.llm.digests import summarize_parts
from terrace.llm.jobs import chat_audit
from terrace.llm.vocabulary import get_tokenizer_path
from tests.llm.texts import RANKS_FILE, hash_text, library_encoding, generate_words
from tests.support import to_multiset, make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BEGIN, ROLE_START, ROLE_END, TURN_END = range(50256, 50260)


@pytest.fixture(scope="module")
def formatter(spark):
    return ChatFormatter(spark, get_tokenizer_path(RANKS_FILE))


def test_loss_mask_covers_only_assistant_tokens(spark, formatter):
    turns_df = make_df(
        spark, [(1, 1, "assistant", " Grüß 日本 "), (1, 0, "user", "Hi")], TURNS_SCHEMA
    )
    segments = ("user", "Hi", "assistant", " Grüß 日本 ")
    user, question, assistant, answer = map(
        library_encoding().encode_ordinary, segments
    )
    prompt = [
        BEGIN,
        ROLE_START,
        *user,
        ROLE_END,
        *question,
        TURN_END,
        ROLE_START,
        *assistant,
        ROLE_END,
    ]
    for learn_turn_end in (False, True):
        (row,) = formatter.format(turns_df, learn_turn_end).collect()
        assert (
            row.text
            == "<s>[ROLE]user[/ROLE]Hi</s>[ROLE]assistant[/ROLE] Grüß 日本 </s>"
        )
        assert row.ids == [*prompt, *answer, TURN_END]
        assert row.loss_mask == [False] * len(prompt) + [True] * len(answer) + [
            learn_turn_end
        ]


def test_escaping_prevents_turn_injection_and_round_trips(spark, formatter):
    rng = random.Random(1)
    fragments = [
        "<s>",
        "</s>",
        "[ROLE]",
        "[/ROLE]",
        "[INST]",
        "[/INST]",
        "/s>",
        "ROLE]",
        "$1",
        *"<[\\ \né",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(600)]
    rows = [
        (n // 6, n, rng.choice(["user", "assistant", "assistant", text]), text)
        for n, text in enumerate(texts)
    ]
    formatted_df = formatter.format(make_df(spark, rows, TURNS_SCHEMA))
    for row in formatted_df.collect():
        assert [token for token in row.ids if token >= BEGIN] == [
            BEGIN,
            *[ROLE_START, ROLE_END, TURN_END] * 6,
        ]
        assert "[INST]" not in row.text and "[/INST]" not in row.text
    for row in formatter.read_back(formatted_df).collect():
        expected_turns = [
            (role, text) for conv_id, _, role, text in rows if conv_id == row.conv_id
        ]
        assert list(map(tuple, row.turns)) == expected_turns
        assert row.learned == [
            text for role, text in expected_turns if role == "assistant" and text
        ]


def test_escape_preserves_ordinary_backslashes(spark):
    escaped_df = spark.range(1).select(
        ChatTemplate().escape(lit(r"\n <\b> </s> <\/s>"))
    )
    assert escaped_df.first()[0] == r"\n <\b> <\/s> <\\/s>"
    with pytest.raises(TerraceError):
        ChatTemplate(turn_end="<<end>>")


def test_concatenated_parts_match_unsplit_conversation(spark, formatter):
    rows = [
        (1, 1000 * n, ("user", "assistant")[n % 2], " ".join(generate_words(9, n)))
        for n in range(60)
    ]
    turns_df = make_df(spark, [*rows, (1, None, "user", "last")], TURNS_SCHEMA)
    (unsplit,) = formatter.format(turns_df).collect()
    parts = formatter.format(turns_df, part_bytes=500).orderBy("part").collect()
    assert len(parts) > 8 and "".join(part.text for part in parts) == unsplit.text
    for column in ("ids", "loss_mask"):
        assert sum((part[column] for part in parts), []) == unsplit[column]


def test_part_size_is_bounded_with_skewed_turn_numbers_and_lengths(
    spark, many_blocks, formatter
):
    turn_numbers = [-(2**62), *range(80), 2**62]
    rows = [
        (conv_id, n, "user", "word " * (30 if n < 40 else 1))
        for conv_id in (1, None)
        for n in turn_numbers
    ]
    turns_df = make_df(spark, [*rows, (2, 0, "user", "short")], TURNS_SCHEMA)
    parts = formatter.format(turns_df, part_bytes=500).orderBy("part").collect()
    assert max(len(part.text) for part in parts) < 750
    for unsplit in formatter.format(turns_df).collect():
        assert (
            "".join(part.text for part in parts if part.conv_id == unsplit.conv_id)
            == unsplit.text
        )


def test_parts_are_hashed_in_order_across_batches(spark, many_blocks):
    texts = {
        1: generate_words(40, 1),
        None: ["", *generate_words(9, 2)],
        2: ["é"],
        3: [""],
    }
    rows = [
        (key, 3 * n, len(parts), len(text), text)
        for key, parts in texts.items()
        for n, text in enumerate(parts)
    ]
    parts_df = make_df(
        spark,
        reversed(rows),
        "key long, part long, n_parts long, n_chars int, text string",
    )
    expected = (
        (key, len("".join(parts)), hash_text("".join(parts)))
        for key, parts in texts.items()
    )
    assert to_multiset(
        summarize_parts(parts_df, "key", ["n_chars"], ["text"])
    ) == to_multiset(expected)


def test_chat_audit_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(400, 1) * 1000)
    ordered_turns = {
        1: [
            (0, "user", None),
            (1, "assistant", "a"),
            (1, "assistant", "a"),
            (1, "user", "b"),
            (None, None, "c"),
        ],
        2: [(0, "assistant", long_text), (5, "assistant", long_text + "!")],
        None: [(None, None, None)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns.items()
        for turn in reversed(turns)
    ]

    def reference_audit(turns):
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        return (
            len(turns),
            hash_text(transcript),
            len(assistant_text),
            hash_text(assistant_text),
            3 + len(transcript) + 15 * len(turns),
        )

    audit_df = chat_audit(
        make_df(spark, rows, TURNS_SCHEMA).selectExpr(
            "*", "7 AS part", "7 AS turns", "7 AS n_parts"
        )
    )
    assert to_multiset(audit_df) == to_multiset(
        (conv_id, *reference_audit(turns)) for conv_id, turns in ordered_turns.items()
    )
    assert chat_audit(make_df(spark, [], TURNS_SCHEMA)).collect() == []
