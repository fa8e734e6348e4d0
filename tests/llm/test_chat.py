"""Tests for chat formatting. All conversations and attachment URIs are synthetic."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm.chat import (
    PARTS_SCHEMA,
    ChatFormat,
    audit_chats,
    format_chats,
    turns_to_messages,
)
from earshot.llm.chat_template import (
    TOKENS_PER_TURN,
    AttachmentTokenCosts,
    TurnWriter,
    parse_turns,
)
from earshot.llm.tables import SCHEMAS
from earshot.session import create_small_df
from earshot.sources.sinks import write_new
from tests.helpers import assert_rows_equal, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import add_conflicting_columns

FRAGMENTS = st.sampled_from(
    [*"<\\/\n😀", "turn>", "role>", "image>", "</turn>\n", "<turn><role>", "a < b"]
)


def compute_expected_audit(conv_id, turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    turns_sha256, loss_sha256 = (
        hashlib.sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
    )
    return conv_id, len(turns), turns_sha256, len(loss_text), loss_sha256


def select_audit_digests(segments_df):
    return audit_chats(segments_df).select(
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    )


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(FRAGMENTS, max_size=4).map("".join),
            st.lists(FRAGMENTS, max_size=10),
        ),
        max_size=3,
    )
)
def test_arbitrary_turns_round_trip(turns):
    formatted = ""
    for role, texts in turns:
        writer = TurnWriter(role, AttachmentTokenCosts())
        for text in texts:
            writer.visit({"type": "text", "text": text})
        formatted += writer.finish()
    assert list(parse_turns(formatted)) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    assert formatted.count("</turn>") == len(turns) and "<image>" not in formatted


def test_attachments_become_placeholders_in_order(spark):
    question = [
        {"type": "text", "text": "look"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
        None,
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"type": "video", "uri": "d.mp4"},
        {"type": "audio", "seconds": float("nan")},
    ]
    oversized_image = {"type": "image", "width": 9999, "height": 9999}
    answer = [
        {"type": "text", "text": "one"},
        oversized_image,
        {"type": "text", "text": "two"},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    (segment,) = format_chats(
        create_small_df(
            spark, rows, f"conv_id int, turn int, role string, parts {PARTS_SCHEMA}"
        )
    ).collect()
    assert segment.formatted == (
        "<turn><role>user</role>look<image><audio><document><attachment><audio></turn>\n"
        "<turn><role>assistant</role>one<image>two</turn>\n"
        "<turn><role>user</role></turn>\n"
    )
    assert [segment.formatted[start:end] for start, end in segment.loss_spans] == [
        "one",
        "two",
    ]
    actual = [
        (segment.formatted[start : start + 4], uri, cost)
        for _, uri, start, cost in segment.attachments
    ]
    uris = ["a.png", "b.wav", "c.pdf", "d.mp4", None, None]
    costs = [3, 51, 3072, 1, 1, 4096]
    assert actual == list(zip("<ima <aud <doc <att <aud <ima".split(), uris, costs))
    # "assistant" is two tokens, and the other five words are one each.
    assert segment.n_tokens == sum(costs) + 3 * TOKENS_PER_TURN + 7


def test_handles_edge_case_rows(spark):
    long_text = "😀 </turn>\n" * 50_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, "c"),
    ]
    rows += [
        (1, -300, "assistant", None),
        (1, 1, "assistant", long_text),
        (1, 1, "assistant", long_text),
        (None, 0, "user", ""),
    ]
    turns_df = add_conflicting_columns(
        create_small_df(spark, rows, SCHEMAS["conversations"]), "parts", "block"
    )
    ordered_turns = [
        ("assistant", ""),
        ("", "c"),
        ("user", "a"),
        ("user", "b"),
        *[("assistant", long_text)] * 2,
    ]
    expected = [
        compute_expected_audit(1, [*ordered_turns, ("assistant", "last")]),
        compute_expected_audit(None, [("user", "")]),
    ]
    assert_rows_equal(
        select_audit_digests(format_chats(turns_to_messages(turns_df))), expected
    )
    assert (
        select_audit_digests(format_chats(turns_to_messages(turns_df.limit(0)))).count()
        == 0
    )


def test_long_conversation_is_split_into_bounded_segments(spark):
    turns = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(3000)]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)]
    messages_df = turns_to_messages(
        create_small_df(spark, rows, SCHEMAS["conversations"])
    )
    segments_df = format_chats(
        messages_df.repartition(4), ChatFormat(block_turns=100, segment_chars=1000)
    )
    ((n_blocks, max_length),) = collect_sorted_rows(
        segments_df.selectExpr("count(DISTINCT block)", "max(length(formatted))")
    )
    assert n_blocks == 30 and max_length < 1100
    assert_rows_equal(
        select_audit_digests(segments_df), [compute_expected_audit(1, turns)]
    )


def test_only_single_segment_conversations_are_flagged_whole(spark, tmp_path):
    rows = [
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "hello"),
        (2, 0, "user", "a"),
        (2, 10, "user", "b"),
    ]
    rows += [
        (3, 0, "user", "a" * 200),
        (3, 1, "user", "b"),
        (4, 0, "user", "a"),
        (4, None, "user", "b"),
    ]
    rows += [(None, None, "user", "a")]
    messages_df = turns_to_messages(
        create_small_df(spark, rows, SCHEMAS["conversations"])
    )
    segments_df = format_chats(
        messages_df, ChatFormat(block_turns=10, segment_chars=200)
    )
    # Short and long conversations each take one formatting pass and one parsing pass.
    assert get_physical_plan(audit_chats(segments_df)).count("MapInArrow") == 4

    stored_df = write_new(segments_df.repartition(5), str(tmp_path / "segments"))
    counts_df = stored_df.groupBy("conv_id", "whole").count()
    assert_rows_equal(
        counts_df,
        [(1, True, 1), (2, False, 2), (3, False, 2), (4, False, 2), (None, True, 1)],
    )
    conv_ids = (1, 2, 3, 4, None)
    assert_rows_equal(
        select_audit_digests(stored_df),
        [
            compute_expected_audit(
                conv_id, [row[2:] for row in rows if row[0] == conv_id]
            )
            for conv_id in conv_ids
        ],
    )
