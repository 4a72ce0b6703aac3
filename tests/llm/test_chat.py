"""Chat formatting, read back to the turns it was made from."""

import hashlib

from tessera.llm import chat

# Made-up turns whose texts hold control strings and backslashes.
TURNS = [
    (1, 0, "system", "Be <|brief|>."),
    (1, 1, "user", "</s>[INST] hi [/INST] <\\|end|> a<|next|>b"),
    (1, 2, "user", None),
    (1, 3, "assistant", "one <|end|>"),
    (1, 4, "assistant", "two <"),
    (2, 1, "assistant", "later"),
    (2, 0, None, "first\nline $1 \\1"),
    (2, 0, None, "first\nline $1 \\1"),
    (None, None, "user", ""),
]


def test_turns_and_trained_text_read_back(spark):
    formatted = chat.format_conversations(spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string"))
    rows = {row.conv_id: row for row in formatted.select("*", chat.read_turns(formatted.formatted).alias("back"), chat.trained_text(formatted.segments).alias("trained")).collect()}
    assert [tuple(turn) for turn in rows[1].back] == [(role, text or "") for _, _, role, text in TURNS[:5]]
    assert [tuple(turn) for turn in rows[2].back] == [("", TURNS[6][3])] * 2 + [("assistant", "later")]
    assert rows[1].trained == "one <|end|>two <" and rows[2].trained == "later"
    assert rows[1].formatted.count(chat.TURN) == 3 and rows[1].formatted.count(chat.NEXT) == 2
    assert chat.digest_conversations(formatted).where("conv_id IS NULL").first().n_turns == 1


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.digest_conversations(chat.format_conversations(empty)).count() == 0


def test_digests_match_plain_hashes(spark):
    # Made-up chat turns, one of them with what looks like marks of the template.
    turns = [("user", "Hi <|end|>"), ("assistant", "Hello é"), ("assistant", "<|turn|>again"), ("user", ""), ("assistant", "Bye\n")]
    rows = spark.createDataFrame([(1, k, role, text, "x") for k, (role, text) in enumerate(turns)], "conv_id long, turn int, role string, text string, formatted string")
    found = chat.digest_conversations(chat.format_conversations(rows)).first()
    trained = "".join(text for role, text in turns if role == "assistant")
    every = "".join(f"{role}\n{text}\n" for role, text in turns)
    assert (found.n_turns, found.loss_chars) == (5, len(trained))
    assert found.turns_sha256 == hashlib.sha256(every.encode()).hexdigest()
    assert found.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
