"""Tests for chat layouts, the chat template and its loss mask, using synthetic conversations."""

import json
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, sequence

from slotwise.llm import jobs
from slotwise.llm.chat_layouts import Layout, TurnRule, canonical_turns, collect_turns
from slotwise.llm.chat_template import ChatTemplate, audit_chats, format_chats
from slotwise.sources.tables import create_local_df
from tests.by_hand import group_by
from tests.support import assert_rows_equal, get_physical_plan, records, read_rows

EXPECTED_TURNS = [("user", "Hi"), ("assistant", "Hello")]
CONVERSION_CASES = [
    ({"prompt": "Hi", "completion": "Hello"}, "prompt_completion", EXPECTED_TURNS),
    (
        {"answer": 4, "question": None, "id": 1},
        "question_answer",
        [("user", ""), ("assistant", "4")],
    ),
    (
        {
            "system": "Be kind",
            "history": [["Hi", "Hello"]],
            "instruction": "Add",
            "input": "1 2",
            "output": "3",
        },
        "instruction_output",
        [
            ("system", "Be kind"),
            *EXPECTED_TURNS,
            ("user", "Add\n\n1 2"),
            ("assistant", "3"),
        ],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        "conversations",
        EXPECTED_TURNS,
    ),
    (
        {
            "prompt": "a summary",
            "response": "of the messages",
            "messages": [
                {
                    "role": "user",
                    "content": [{"type": "image"}, {"type": "text", "text": "Hi"}],
                },
                {"role": "assistant", "content": "Hello"},
                {"content": "\ud800"},
            ],
        },
        "messages",
        [*EXPECTED_TURNS, ("", "?")],
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "Hello"}]}]},
        "contents",
        EXPECTED_TURNS[1:],
    ),
    ({"q": {"body": "Hi"}, "a": "Hello"}, None, None),
    ([1, 2], None, None),
]


def convert_lines(spark, lines, **options):
    df = create_local_df(spark, zip(lines), "record string")
    chats = df.select(canonical_turns("record", **options).alias("chat"))
    return [row["chat"] for row in records(chats)]


def to_role_text_pairs(turns):
    return turns and [(turn["role"], turn["text"]) for turn in turns]


def reference_audit(rows):
    for conv_id, conv_rows in group_by(rows, lambda row: row[0]).items():
        turns = [
            t[2:]
            for t in sorted(
                (r[1] is None, r[1] or 0, r[2] or "", r[3] or "") for r in conv_rows
            )
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        trained_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, trained_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, trained_text)
        )
        yield conv_id, len(turns), transcript_digest, len(trained_text), trained_digest


def test_converts_each_layout_to_canonical_turns(spark):
    chats = convert_lines(
        spark, [json.dumps(record) for record, _, _ in CONVERSION_CASES]
    )
    assert [(chat["layout"], to_role_text_pairs(chat["turns"])) for chat in chats] == [
        r[1:] for r in CONVERSION_CASES
    ]
    assert len({chat["fingerprint"] for chat in chats}) == len(CONVERSION_CASES)


def test_malformed_records_have_null_fingerprint(spark):
    chats = convert_lines(spark, [None, "", '{"cut": ', "[" * 200_000])
    assert chats == [{"fingerprint": None, "layout": None, "turns": None}] * 4


def test_fingerprint_ignores_values_and_key_order_and_can_be_pinned(spark):
    lines = [
        '{"q": {"body": "Hi"}, "a": ["Hello"]}',
        '{"a": ["x", "y"], "q": {"body": null}}',
    ]
    first, second = convert_lines(spark, lines)
    assert first["fingerprint"] == second["fingerprint"]
    layout = Layout(
        "own", (), (TurnRule(("q.body",), "user"), TurnRule(("a[]",), "assistant"))
    )
    pinned, _ = convert_lines(spark, lines, pinned={first["fingerprint"]: layout})
    assert to_role_text_pairs(pinned["turns"]) == EXPECTED_TURNS


def test_format_chats_returns_expected_text_and_loss_spans(spark):
    rows = [
        (json.dumps({"prompt": "😀</s>", "completion": "a\\<|end|>"}), "old", 1),
        (None, "old", 2),
    ]
    formatted = format_chats(
        create_local_df(spark, rows, "record string, layout string, turns int")
    )
    assert "Exchange" not in get_physical_plan(formatted)
    known, unknown = records(formatted.drop("fingerprint"))
    assert known == {
        "layout": "prompt_completion",
        "turns": 1,
        "formatted": r"<|role|>user<|text|>😀<\/s><|end|>"
        r"<|role|>assistant<|text|>a\\<\|end|><|end|>",
        "loss_spans": [{"start": 58, "end": 69}],
    }
    assert unknown == {
        "layout": None,
        "turns": 2,
        "formatted": None,
        "loss_spans": None,
    }


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("[R.", "(T$", "{E*", ("aa", "^^"), ("user", "assistant")),
    ],
)
def test_adversarial_text_round_trips_without_injecting_control_tokens(spark, template):
    rng = random.Random(12)
    control_tokens = (*template.markers, *template.reserved)
    fragments = [
        *control_tokens,
        *(c[:-1] for c in control_tokens),
        *(c[1:] for c in control_tokens),
        *"\\\\\n$a😀",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(i % 5)
        ]
        for i in range(400)
    ]
    chats.append([("assistant", "\\<s>" * 200_000)])
    df = create_local_df(
        spark, zip(chats), "turns array<struct<role: string, text: string>>"
    )
    rendered = df.select(template.render(col("turns")).alias("chat")).select("chat.*")
    text = col("formatted")
    spans = col("loss_spans")
    round_trip_df = rendered.select(
        text, template.parse(text), template.trained_text(text, spans)
    )
    for turns, (formatted, parsed, trained_text) in zip(
        chats, round_trip_df.collect(), strict=True
    ):
        assert to_role_text_pairs(parsed) == turns
        assert trained_text == "".join(
            content for role, content in turns if role in template.trained_roles
        )
        assert all(formatted.count(marker) == len(turns) for marker in template.markers)
        assert not any(token in formatted for token in template.reserved)


def test_rejects_ambiguous_templates():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(end_marker="###")
    with pytest.raises(ValueError, match="two characters"):
        ChatTemplate(text_marker="\n")


@pytest.mark.parametrize("turns_per_part", [256, 3])
def test_edge_case_audit_matches_reference_regardless_of_part_size(
    spark, turns_per_part
):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(600, -9, -1)
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, None, "assistant", "z"),
    ]
    rows += [(3, 0, None, None), (None, 1, "assistant", ""), (None, 0, "system", "s")]
    df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    parts = collect_turns(
        df.withColumns({"part": lit(0), "turns": lit(0)}), turns_per_part
    )
    assert parts.agg(F.max(F.size("turns"))).first()[0] == turns_per_part
    chats = parts.select("*", inline(array(ChatTemplate().render(col("turns")))))
    assert_rows_equal(audit_chats(chats).drop("formatted_chars"), reference_audit(rows))


@pytest.mark.parametrize("turns_per_part", [256, 3])
def test_turn_order_breaks_ties_on_full_text(spark, turns_per_part):
    # Synthetic turns that share a turn number and role, and differ only after a long common prefix.
    texts = [
        f"{word * 100} {suffix}" for word in ("again", "more") for suffix in "abcdefgé"
    ]
    rows = [(1, 0, "assistant", text) for text in reversed(texts)]
    df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    parts = collect_turns(df, turns_per_part).orderBy("part").collect()
    assert [turn.text for part in parts for turn in part.turns] == texts


def test_job_formats_all_sample_conversations(spark, sample_tables):
    audit_df = audit_chats(jobs.formatted_conversations(spark, sample_tables))
    rows = [tuple(row.values()) for row in read_rows(sample_tables, "conversations")]
    assert_rows_equal(audit_df.drop("formatted_chars"), reference_audit(rows))


def test_splits_conversations_only_above_part_size(spark):
    # Synthetic conversations of 250 to 269 turns.
    turn = explode(sequence(lit(1), col("id"))).alias("turn")
    turns_df = spark.range(250, 270).select(col("id").alias("conv_id"), turn)
    parts = collect_turns(
        turns_df.withColumns({"role": lit("user"), "text": lit("again")})
    )
    expected = [(size, 0, min(size, 256)) for size in range(250, 270)]
    expected += [(size, 1, size - 256) for size in range(257, 270)]
    assert_rows_equal(parts.select("conv_id", "part", F.size("turns")), expected)
