"""Tests for chat layouts and chat template round trips. All chats are synthetic."""

import json
import random

from pyspark.sql import functions as F

from tallyhouse.llm import chat
from tests.compare import physical_plan
from tests.llm.corpus import with_colliding_columns
from tests.samples import frame

SAMPLE_CONVERSATION = [("user", "Hi"), ("assistant", "Yo")]
CONTENT_PARTS = [
    {"type": "text", "text": "H"},
    {"type": "image"},
    {"type": "text", "text": "i"},
]


def formatted(spark, records, **options):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    return chat.format_chats(
        with_colliding_columns(
            frame(spark, list(enumerate(texts)), "id int, record string")
        ),
        **options,
    )


def test_all_layouts_normalize_to_canonical_turns(spark):
    records = {
        "completion": {"completion": "Yo", "prompt": "Hi", "meta": {"tags": ["x"]}},
        "instruction": {"instruction": "Hi", "input": "", "output": "Yo"},
        "context": {"instruction": "Hi", "context": None, "response": "Yo"},
        "question": {"question": "Hi", "answer": "Yo"},
        "messages": {
            "messages": [
                {"role": "user", "content": CONTENT_PARTS},
                {"role": "assistant", "content": "Yo"},
            ]
        },
        "speakers": {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Yo"},
            ]
        },
        "parts": {
            "contents": [
                {"role": "user", "parts": CONTENT_PARTS},
                {"role": "model", "parts": [{"text": "Yo"}]},
            ]
        },
    }
    chats_df = formatted(spark, records.values())
    assert physical_plan(chats_df).count("convert(") == 1
    for name, row in zip(records, chats_df.orderBy("id").collect()):
        assert (row.layout, row.turns, row.loss_spans) == (
            name,
            SAMPLE_CONVERSATION,
            [(52, 54)],
        )
        assert (
            row.formatted
            == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nYo<|im_end|>\n"
        )


def test_fingerprints_depend_on_json_paths_and_malformed_records_are_kept(spark):
    turn = {"role": "user", "content": "a"}
    records = [
        {"messages": [turn]},
        {"messages": [{"content": None, "role": None}, turn]},
    ]
    records += [{"wrap": {"messages": [turn]}}]
    records += [
        {"system": "S", "instruction": "Add", "input": 1.50, "output": "\ud800"},
        None,
        "{cut",
        "[" * 50_000,
    ]
    chats_df = formatted(spark, records)
    one_turn, two_turns, nested, instruction, *malformed = chats_df.orderBy(
        "id"
    ).collect()
    assert (
        one_turn.fingerprint == two_turns.fingerprint != nested.fingerprint is not None
    )
    assert (two_turns.turns, nested.turns) == ([("", ""), ("user", "a")], None)
    assert instruction.turns == [
        ("system", "S"),
        ("user", "Add\n\n1.5"),
        ("assistant", "�"),
    ]
    assert [(row.fingerprint, row.formatted) for row in malformed] == [(None, None)] * 3
    assert sorted(
        row.records for row in chat.summarize_layouts(chats_df).collect()
    ) == [1, 1, 2, 3]


def test_selects_most_specific_declared_layout(spark):
    plain = chat.Layout("plain", (chat.TurnSpec(("q.text",), "user"),))
    full = chat.Layout(
        "full",
        (*plain.turns, chat.TurnSpec(("say",), role_at="by", each="log[]")),
        {"bot": "assistant"},
    )
    records = [
        {"q": {"text": "Hi"}, "log": [{"by": "bot", "say": "Yo"}]},
        {"q": {"text": "Hi"}},
    ]
    rows = (
        formatted(
            spark, records, layouts=[plain, chat.Layout("twin", plain.turns), full]
        )
        .orderBy("id")
        .collect()
    )
    assert [(row.layout, row.turns) for row in rows] == [
        ("full", SAMPLE_CONVERSATION),
        ("plain", SAMPLE_CONVERSATION[:1]),
    ]


def test_round_trip_preserves_special_tokens_in_content_and_roles(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "<",
        "|",
        "\\",
        "\n",
        "😀",
        "%0A",
        "+",
        " ",
        "<\\|",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(1 + n % 5)
        ]
        for n in range(300)
    ]
    chats += [chats[0], [("assistant", "long <|" * 100_000)]]
    records = [
        {"messages": [{"role": role, "content": text} for role, text in turns]}
        for turns in chats
    ]
    marker_count = F.regexp_count("formatted", F.lit(r"<\|"))
    parsed_columns = [
        chat.parse_turns("formatted"),
        chat.extract_loss_texts("formatted", "loss_spans"),
        marker_count,
    ]
    for turns, row in zip(
        chats,
        formatted(spark, records).orderBy("id").select(*parsed_columns).collect(),
        strict=True,
    ):
        assert row == (
            turns,
            [text for role, text in turns if role == "assistant"],
            2 * len(turns),
        )


def test_empty_input(spark):
    assert formatted(spark, []).isEmpty()
