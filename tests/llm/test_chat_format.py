"""Reply trees formatted as conversations and read back."""

import hashlib

from tickframe.llm.chat_format import best_branches, chat_report, format_conversations, linear_replies, read_turns


def test_best_branch_of_each_tree(spark):
    # a made-up tree of replies with an orphan, a loop and a tree without an id
    rows = [(1, "a", None, "user", "hi", 0.0), (1, "b", "a", "assistant", "x", 1.0), (1, "c", "a", "assistant", "<turn>\\o</turn>", 2.0),
            (1, "d", "c", "user", "bye", -5.0), (1, "e", "b", "user", None, 0.0), (1, "z", "gone", "user", "orphan", -9.0),
            (2, "p", "q", "user", "loop", 0.0), (2, "q", "p", "user", "loop", 0.0), (None, "p", None, None, "x", None)]
    tree = spark.createDataFrame(rows, "tree int, message string, parent string, role string, text string, score double")
    found = format_conversations(tree, tree, branches=2).withColumn("turns", read_turns("formatted")).collect()
    texts = {(r.tree, r.leaf): [tuple(t) for t in r.turns] for r in found}
    assert texts == {(1, "e"): [("user", "hi"), ("assistant", "x"), ("user", "")],
                     (1, "d"): [("user", "hi"), ("assistant", "<turn>\\o</turn>"), ("user", "bye")], (None, "p"): [("", "x")]}
    for r in found:
        assert [r.formatted[s.start:s.start + s.length] for s in r.loss] == (
            ["x"] if r.leaf == "e" else ["\\o\\\\o\\c"] if r.leaf == "d" else [])
    assert format_conversations(tree.limit(0), tree.limit(0)).count() == 0


def test_long_threads_keep_their_order(spark):
    turns = spark.range(300).selectExpr("1L conv_id", "id turn")
    path = best_branches(linear_replies(turns)).collect()
    assert sorted((r.place, int(r.node.message)) for r in path) == [(k + 1, k) for k in range(300)]


def test_conversations_are_read_back_exactly(spark):
    # made-up turns with control strings, backslashes, emoji, nulls and repeated rows
    texts = ["\\### </turn>\n<turn>", "\\\\o \\c\\", "\U0001F600 é", None, "", "same", "same"]
    rows = [(7, None if k == 3 else min(k, 5), "assistant" if k % 2 else "user\n>", t, "x") for k, t in enumerate(texts)]
    chats = spark.createDataFrame([*rows, (None, 1, None, "alone", "x")], "conv_id long, turn long, role string, text string, leaf string")
    found = {r.conv_id: r for r in chat_report(chats).collect()}
    assert len(found) == 2
    ordered = sorted(((-1 if r[1] is None else r[1], r[2], r[3] or "") for r in rows))
    said = "".join(t for _, role, t in ordered if role == "assistant")
    lines = "".join(f"{role}\n{t}\n" for _, role, t in ordered)
    assert (found[7].n_turns, found[7].loss_chars) == (7, len(said))
    assert found[7].turns_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert found[7].loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
