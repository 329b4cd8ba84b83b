"""All chat turns in this file are synthetic."""

import hashlib
import random
from itertools import groupby

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from pointframe.llm.chat import (
    WindowBudget,
    escape,
    format_conversations,
    parse_turns,
    render_turn,
    unescape,
)
from pointframe.llm.chat_audit import compute_conversation_digests
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_clashing_columns

MARKERS = ["<turn>", "<text>", "</turn>", "<|endoftext|>"]
adversarial_text = st.lists(
    st.sampled_from([*MARKERS, "\\", "<", "\n", "turn>", "a"])
).map("".join)


def create_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    ).coalesce(2)


def group_turns_by_conversation(rows):
    """Return the ordered (role, text) pairs of each conversation."""
    sorted_turns = sorted(
        (str(conv_id), turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    return {
        conv_id: [turn[3:] for turn in turns]
        for conv_id, turns in groupby(sorted_turns, lambda turn: turn[0])
    }


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(st.lists(st.tuples(adversarial_text, adversarial_text)))
def test_template_round_trips_and_escapes_all_markers(turns):
    assert parse_turns("".join(render_turn(*turn) for turn in turns)) == turns
    assert not any(marker in escape(text) for _, text in turns for marker in MARKERS)


def test_spans_match_hand_computed_values():
    budget = WindowBudget(tokens=100, history_turns=2, history_tokens=40)
    spans = [
        (repeated, list(new))
        for repeated, new in budget.spans([10, 30, 20, 20, 40, 45, 200, 5], 0, True)
    ]
    assert spans == [
        ([], [0, 1, 2, 3]),
        ([0, 2, 3], [4]),
        ([0, 4], [5]),
        ([0], [6]),
        ([0], [7]),
    ]


def test_windows_respect_budget_keep_system_turn_and_include_each_target_once(
    spark, corpus_dir, library_ids
):
    rng = random.Random(0)
    budget = WindowBudget(
        tokens=160, history_turns=2, history_tokens=60, segment_turns=16
    )
    roles = ["user", "assistant"]
    rows = [
        *(
            tuple(row.values())
            for row in pq.read_table(f"{corpus_dir}/conversations.parquet").to_pylist()
        ),
        (-1, -5, "system", "Be brief."),
        *(
            (conv_id, 10 * n, roles[n % 2], generate_text(rng.randint(1, 20), n))
            for conv_id in (-1, -2, None)
            for n in range(64)
        ),
        (-2, 135, "system", "A late system turn is an ordinary one."),
        *(
            (-3, n, roles[n % 2], text)
            for n, text in enumerate(
                [*EDGE_CASE_TEXTS, *MARKERS, "\\", generate_text(30_000, 1)]
            )
        ),
        *[(-4, 1, "assistant", "again")] * 40,
        *[
            (-5, None, "user", "last"),
            (-5, 0, None, "b"),
            (-5, 0, None, "a"),
            (-6, 0, "system", "alone"),
        ],
    ]
    rng.shuffle(rows)
    expected = group_turns_by_conversation(rows)
    windows_df = format_conversations(
        with_clashing_columns(create_turns_df(spark, rows), "segment", "key"), budget
    )
    assert windows_df.filter("n_repeated > 1 AND first_turn % 16 = 0").count() > 0
    for window in windows_df.collect():
        turns, all_turns = parse_turns(window.text), expected[str(window.conv_id)]
        num_pinned = int(all_turns[0][0] == "system" and window.first_turn > 0)
        history, new_turns = (
            turns[num_pinned : window.n_repeated],
            turns[window.n_repeated :],
        )
        assert (
            turns
            == all_turns[:num_pinned]
            + all_turns[
                window.first_turn - len(history) : window.first_turn + len(new_turns)
            ]
        )
        assert (
            len(history) <= 2
            and sum(len(library_ids(render_turn(*turn))) for turn in history) <= 60
        )
        assert window.n_tokens == len(library_ids(window.text))
        assert window.over_budget == (window.n_tokens > 160)
        assert not window.over_budget or len(turns) <= 1 + (all_turns[0][0] == "system")
        targets = [unescape(window.text[start:end]) for start, end in window.loss_spans]
        assert targets == [text for role, text in new_turns if role == "assistant"]

    original_digests, repartitioned_digests = (
        set(compute_conversation_digests(df).collect())
        for df in (windows_df, windows_df.repartition(3))
    )
    assert original_digests == repartitioned_digests
    digests = {str(row.conv_id): row[1:5] for row in original_digests}
    for conv_id, turns in expected.items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert digests.pop(conv_id) == (
            len(turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )
    assert not digests


def test_empty_input_produces_no_windows(spark):
    assert (
        compute_conversation_digests(
            format_conversations(create_turns_df(spark, []))
        ).collect()
        == []
    )


def test_token_budget_uses_configured_tokenizer(spark, tokenizer_dir, byte_level):
    turns_df = create_turns_df(
        spark,
        [(1, n, ["user", "assistant"][n % 2], generate_text(12, n)) for n in range(20)],
    )
    windows = format_conversations(
        turns_df, WindowBudget(tokens=150), tokenizer_dir / "byte_bpe_50k.json"
    ).collect()
    assert sum(len(window.loss_spans) for window in windows) == 10
    assert all(
        window.n_tokens == len(byte_level[1](window.text)) <= 150 for window in windows
    )
