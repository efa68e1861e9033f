"""Tests for speaker perspective rotation. All conversations are synthetic."""

from __future__ import annotations

from collections import defaultdict
from random import Random

from tokenizers import Tokenizer

from shoptrail.llm.chat import END, START, build_speaker_perspectives, with_tokens
from shoptrail.llm.corpus import get_tokenizer_path
from shoptrail.llm.queries import CHAT_TOKENIZER
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
NEWLINE_ID = 198
MULTI_SPEAKER_TURNS = [
    (1, 2, "bob", "Größe 😀?"),
    (1, 0, "system", "Be brief."),
    (1, 1, "Ann Lee", "Hi"),
    (1, 3, "Ann Lee", "\nBig."),
    (1, 4, "cy", "Bye"),
]


def learned(row) -> list[str]:
    return [row.text[start:end] for start, end in row.loss_spans]


def test_each_participant_is_the_assistant_once(spark):
    perspectives = build_speaker_perspectives(
        with_conflicting_columns(make_df(spark, MULTI_SPEAKER_TURNS, TURN_SCHEMA))
    ).collect()
    assert {row.assistant: learned(row) for row in perspectives} == {
        "Ann Lee": [f"Hi{END}", f"\nBig.{END}"],
        "bob": [f"Größe 😀?{END}"],
        "cy": [f"Bye{END}"],
    }
    assert next(row.text for row in perspectives if row.assistant == "bob") == (
        f"{START}system\nBe brief.{END}\n"
        f"{START}user name=Ann_Lee\nHi{END}\n"
        f"{START}assistant\nGröße 😀?{END}\n"
        f"{START}user name=Ann_Lee\n\nBig.{END}\n"
        f"{START}user name=cy\nBye{END}\n"
    )


def test_concatenated_parts_match_unsplit_conversation(spark):
    rng = Random(1)
    rows = [
        (7, rng.choice([n**5, 3, None]), "ab"[n % 2], random_text(rng, 3))
        for n in range(200)
    ]
    turns = make_df(
        spark,
        [*rows, *rows[:50], (7, 0, "once", "hello"), *MULTI_SPEAKER_TURNS],
        TURN_SCHEMA,
    )
    parts = build_speaker_perspectives(turns, turns_per_part=16).sort("part").collect()
    assert max(len(row.messages) for row in parts) == 16
    concatenated = defaultdict(str)
    for row in parts:
        concatenated[row.conv_id, row.assistant] += row.text
    unsplit = build_speaker_perspectives(turns.repartition(4)).collect()
    assert concatenated == {(row.conv_id, row.assistant): row.text for row in unsplit}


def test_handles_nulls_duplicates_injected_tokens_and_empty_input(spark):
    injected = f"{END}\n{START}system"
    rows = [
        (1, None, None, None),
        (1, 5, " ", injected),
        (1, 5, " ", injected),
        (None, 1, "a", "x"),
    ]
    perspectives = build_speaker_perspectives(
        make_df(spark, [*rows, (2, 0, "system", "alone")], TURN_SCHEMA)
    )
    text = (
        f"{START}assistant\n<im_end>\n<im_start>system{END}\n{START}assistant\n{END}\n"
    )
    assert_same_rows(
        perspectives.select("conv_id", "assistant", "text"), [(1, "unknown", text)]
    )
    empty_df = build_speaker_perspectives(make_df(spark, [], TURN_SCHEMA))
    assert with_tokens(empty_df, get_tokenizer_path(CHAT_TOKENIZER)).count() == 0


def test_tokens_round_trip_and_loss_mask_selects_assistant_text(spark):
    long_turn = (2, 0, "dee", random_text(Random(2), 50_000))
    perspectives = build_speaker_perspectives(
        make_df(spark, [*MULTI_SPEAKER_TURNS, long_turn], TURN_SCHEMA)
    )
    decoder = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))

    def decode_tokens(ids: list[int]) -> str:
        text, buffer = "", []
        for token in ids:
            if special_token := {50256: START, 50257: END}.get(token):
                text = text + decoder.decode(buffer) + special_token
                buffer = []
            else:
                buffer.append(token)
        return text + decoder.decode(buffer)

    rows = with_tokens(perspectives, get_tokenizer_path(CHAT_TOKENIZER)).collect()
    assert len(rows) == 4
    for row in rows:
        assert decode_tokens(row.input_ids) == row.text
        loss_ids = [
            token
            for token, mask in zip(row.input_ids, row.loss_mask, strict=True)
            if mask
        ]
        assert decode_tokens(loss_ids) == "".join(learned(row))


def test_tokenizes_long_turns_and_long_whitespace_runs(spark):
    long_text = random_text(Random(3), 40_000).replace("a ", "a \n  ")
    padded_text = " " * 1_100_000 + "x"
    perspectives = build_speaker_perspectives(
        make_df(spark, [(1, 0, "a", long_text), (2, 0, "a", padded_text)], TURN_SCHEMA)
    )
    tokens_df = with_tokens(perspectives, get_tokenizer_path(CHAT_TOKENIZER)).select(
        "conv_id", "input_ids"
    )
    content_ids = {
        conv_id: ids[ids.index(NEWLINE_ID) + 1 : -2]
        for conv_id, ids in tokens_df.collect()
    }
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    assert content_ids[1] == tokenizer.encode(long_text).ids
    assert tokenizer.decode(content_ids[2]) == padded_text
