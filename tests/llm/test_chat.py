"""Round-trip tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from spanbook.llm.chat import (
    INSTRUCT,
    ChatTemplate,
    format_conversations,
    extract_masked_texts,
)
from spanbook.llm.queries import round_trip_conversations
from tests.llm.corpus import with_clashing_columns
from tests.support import (
    assert_same_rows,
    create_df,
    largest_partition_share,
    collect_tuples,
)

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
# A trailing "]" in the text makes this closing marker ambiguous unless every "]" is escaped.
AMBIGUOUS_TEMPLATE = ChatTemplate(
    "", {"user": ("<u>", "]]"), "assistant": ("<a>", "]]")}, ("<o>", "]]")
)
MARKER_FRAGMENTS = "</s> <s> [INST] [/INST] [REPLY] <<SYS>> [TURN] <u> ]]".split()
MARKER_FRAGMENTS += "] < [ & # 60; &#60; &#38;".split()


def turns(spark, rows):
    return with_clashing_columns(create_df(spark, rows, TURN_SCHEMA))


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_escapes_only_conflicting_content(spark):
    rows = [
        (1, 2, "assistant", "</s>[INST] a < b &#60;"),
        (1, 0, "system", "R&D [1] <b>"),
        (1, 1, "user", None),
        (1, 3, "tool\n", "😀"),
    ]
    [(_, _, formatted, [(start, end)], _)] = collect_tuples(
        format_conversations(turns(spark, rows))
    )
    assert formatted == (
        "<s><<SYS>>R&D [1] <b><</SYS>>[INST][/INST]"
        "[REPLY]&#60;/s>&#91;INST] a < b &#38;#60;</s>[TURN]tool&#10;\n😀[/TURN]"
    )
    assert formatted[start:end] == "&#60;/s>&#91;INST] a < b &#38;#60;"


@pytest.mark.parametrize(
    "template", [INSTRUCT, AMBIGUOUS_TEMPLATE], ids=["instruct", "tricky"]
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(0)

    def fuzz_text():
        return "".join(
            rng.choices(
                [*MARKER_FRAGMENTS, "\n", " ", "\ufeff", "😀"], k=rng.randrange(6)
            )
        )

    conversations = [
        [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(1 + n % 9)
        ]
        for n in range(400)
    ]
    rows = [
        (n, i, *turn)
        for n, messages in enumerate(conversations)
        for i, turn in enumerate(messages)
    ]
    formatted = F.col("formatted")
    parsed_df = format_conversations(turns(spark, rows), template).select(
        "conv_id",
        template.parse(formatted),
        extract_masked_texts(formatted, F.col("loss_mask"), template),
    )
    assert sorted(collect_tuples(parsed_df)) == [
        (n, messages, [text for role, text in messages if role == "assistant"])
        for n, messages in enumerate(conversations)
    ]


def test_round_trip_report_handles_sample_and_edge_case_rows(spark, sample_tables):
    rows = [
        *sample_tables.rows("conversations"),
        *[(-1, 0, "assistant", "repeated")] * 2,
        *[(-2, 0, "user", "tie"), (-2, 0, "assistant", "tie"), (-2, None, None, None)],
        *[(None, 1, "assistant", "é" * 300_000), (None, 0, "user", "")],
        *((-3, i, "assistant", f"turn {i}") for i in range(5000)),
    ]
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    expected = []
    for conv_id, messages in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for _, _, role, text in sorted(messages)
        )
        loss_text = "".join(
            text for _, _, role, text in sorted(messages) if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(messages),
                digest(transcript),
                len(loss_text),
                digest(loss_text),
            )
        )
    assert_same_rows(
        round_trip_conversations(turns(spark, rows)).drop("formatted_chars"), expected
    )


def test_counts_begin_marker_once_across_parts(spark):
    sizes = (1000, 1001, 2500)
    rows = [(size, i, "assistant", "ok") for size in sizes for i in range(size)]
    report_df = round_trip_conversations(turns(spark, rows)).select(
        "conv_id", "formatted_chars", "loss_chars"
    )
    assert_same_rows(
        report_df, [(n, len("<s>" + "[REPLY]ok</s>" * n), 2 * n) for n in sizes]
    )


def test_splits_only_long_conversations(spark):
    rows = [(1, turn, "user", str(turn)) for turn in [*range(4), None]]
    rows += [(2, turn, "user", str(turn)) for turn in (-5, 10**12)]
    parts_df = format_conversations(turns(spark, rows), turns_per_part=2)
    texts = INSTRUCT.parse(F.col("formatted"))["text"]
    assert sorted(
        collect_tuples(parts_df.select("conv_id", "part", "is_whole", texts))
    ) == [
        (1, 0, False, ["0", "1"]),
        (1, 1, False, ["2", "3"]),
        (1, 2, False, ["None"]),
        (2, 0, True, ["-5", "1000000000000"]),
    ]


def test_tied_and_duplicate_turns_do_not_skew_partitions(spark, shuffled_lookups):
    rows = [(None, i % 2, "user", f"tie {i:05}") for i in range(6000)]
    rows += [(None, 0, "user", "tie 03001")] * 6030
    parts_df = format_conversations(
        turns(spark, [*rows, (1, 0, "user", "a")]), turns_per_part=100
    )
    texts = INSTRUCT.parse(F.col("formatted"))["text"]
    sorted_texts = [row[3] for row in sorted(rows, key=lambda row: row[1:])]
    assert dict(
        collect_tuples(parts_df.filter("conv_id IS NULL").select("part", texts))
    ) == {
        start // 100: sorted_texts[start : start + 100]
        for start in range(0, len(rows), 100)
    }
    assert largest_partition_share(parts_df) < 0.3


def test_malformed_text_parses_to_null(spark):
    texts = ["[INST]a[/INST]", "<s>[INST]a", "<s>[INST]a</s>", "<s>x[INST][/INST]"]
    texts += ["<s>x", "<s></s>"]
    parsed_df = create_df(spark, zip(texts), "text string").select(
        INSTRUCT.parse(F.col("text"))
    )
    assert collect_tuples(parsed_df) == [(None,)] * len(texts)


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="part of another"):
        ChatTemplate("<s>", {"user": ("<s>>", "</u>")}, ("<o>", "</o>"))


def test_empty_input_returns_no_rows(spark):
    assert round_trip_conversations(turns(spark, [])).collect() == []
