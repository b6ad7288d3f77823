"""Chat formatting: exact round trip, and examples compared with a plain expansion."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from hazmart.llm import chat

# Made-up turns that imitate the template's own marks.
SAID = ["\\### Assistant: </turn> ok", "", None, "a\nb", "####</turn>\n\\", "\\\\/\\#", "é\U0001f600 ok", "### user:\nhi</turn>\n"]


def conversations(spark):
    rows = [(1, i, ["user", "assistant"][i % 2], text, "clash") for i, text in enumerate(SAID)]
    rows += [(2, 0, "system", "s", ""), (2, 1, "user", "only a question", "")]
    rows += [(3, None, None, "x", ""), (3, 5, "assistant", "same", ""), (3, 5, "assistant", "same", ""), (3, 6, "tool:\nx:", "t", "")]
    return rows, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, example string")


def ordered(rows, conv_id):
    own = [r for r in rows if r[0] == conv_id]
    return [(r[2] or "", r[3] or "") for r in sorted(own, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))]


def test_digests_read_back_from_the_formatted_text(spark):
    rows, turns = conversations(spark)
    got = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    assert set(got) == {1, 2, 3}
    for conv_id, result in got.items():
        said = ordered(rows, conv_id)
        loss = "".join(text for role, text in said if role == "assistant")
        assert result.n_turns == len(said)
        assert result.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert (result.loss_chars, result.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert result.formatted_chars > sum(len(r) + len(t) for r, t in said)


def test_each_reply_has_all_earlier_turns_as_context(spark):
    rows, turns = conversations(spark)
    formatted = chat.format_conversations(turns)
    whole = {}
    for r in sorted(formatted.collect(), key=lambda r: (r.conv_id, r.position)):
        whole.setdefault(r.conv_id, []).append(r.text)
    examples = chat.example_texts(formatted).collect()
    assert len(examples) == sum(r[2] == "assistant" for r in rows)
    for example in examples:
        said = ordered(rows, example.conv_id)
        at = [i for i, (role, _) in enumerate(said) if role == "assistant"][example.example - 1]
        assert example.text == "".join(whole[example.conv_id][:at + 1])
        assert chat.unescaped(example.text[example.loss_start:example.loss_end]) == said[at][1]


def test_digests_tell_what_the_written_examples_hold(spark):
    _, turns = conversations(spark)
    written = chat.written_texts(chat.format_conversations(turns))
    sizes = {}
    for r in written.collect():
        sizes[r.conv_id] = sizes.get(r.conv_id, 0) + len(r.text)
    assert {r.conv_id: r.formatted_chars for r in chat.read_back(written).collect()} == sizes
    whole = {r.conv_id: r.turns_sha256 for r in chat.read_back(written).collect()}
    damaged = written.withColumn("text", F.replace("text", F.lit("only a"), F.lit("only b")))  # made-up damage
    assert {r.conv_id for r in chat.read_back(damaged).collect() if r.turns_sha256 != whole[r.conv_id]} == {2}


def test_no_text_forges_a_turn(spark):
    _, turns = conversations(spark)
    for row in chat.format_conversations(turns).collect():
        assert row.text.count("</turn>") == 1 and row.text.count("###") == 1


def test_empty_table(spark):
    _, turns = conversations(spark)
    assert chat.conversation_digests(turns.limit(0)).count() == 0
