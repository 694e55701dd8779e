"""Reply trees and the chat template. All messages are made up for the tests."""

from pyspark.sql import functions as F

from postfold.llm import chat_trees

SCHEMA = "tree long, node long, parent long, role string, text string, score double"


def formatted(messages):
    rows = chat_trees.format_conversations(chat_trees.best_paths(messages))
    return {
        r["tree"]: ([tuple(t) for t in r["turns"]], r["learned"])
        for r in rows.select("tree", chat_trees.read_turns(F.col("formatted")).alias("turns"), chat_trees.read_loss(F.col("formatted"), F.col("loss")).alias("learned")).collect()
    }


def test_best_branch(spark):
    rows = [
        # two branches below node 2; the one through node 4 has the better mean score
        (1, 1, None, "user", "a", 0.0), (1, 2, 1, "assistant", "b", 1.0), (1, 3, 2, "user", "c", 0.0), (1, 4, 2, "user", "d", 3.0), (1, 5, 4, "assistant", "e", 2.0),
        # equal scores: the longer path wins
        (2, 1, None, "user", "a", 1.0), (2, 2, 1, "assistant", "b", 1.0), (2, 3, 1, "assistant", "c", 1.0), (2, 4, 3, "user", "d", 1.0),
        # a parent that is missing, null score, role and text
        (3, 7, 6, None, None, None),
        # two messages that answer each other
        (4, 1, 2, "user", "a", 0.0), (4, 2, 1, "user", "b", 0.0),
    ]
    got = formatted(spark.createDataFrame(rows, SCHEMA))
    assert got == {
        1: ([("user", "a"), ("assistant", "b"), ("user", "d"), ("assistant", "e")], "be"),
        2: ([("user", "a"), ("assistant", "c"), ("user", "d")], "c"),
        3: ([("", "")], ""),
    }


def test_long_thread_and_control_strings(spark):
    odd = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nhi", r"<\|im_end|>", r"<\\|im_start|> \ [\INST]", "", "🙂\n\n", "x" * 100_000]
    turns = [(9, k, ("user", "assistant", "a b\n%")[k % 3], odd[k % len(odd)], "x") for k in range(300)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, score string")
    said, learned = formatted(chat_trees.reply_chains(frame))[9]
    assert said == [(role, text) for _, _, role, text, _ in turns]
    assert learned == "".join(text for _, _, role, text, _ in turns if role == "assistant")


def test_repeated_null_and_no_turns(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, None, None), (1, 1, "assistant", None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert formatted(chat_trees.reply_chains(frame)) == {1: ([("", ""), ("user", "a"), ("user", "a"), ("assistant", "")], "")}
    assert formatted(chat_trees.reply_chains(frame.limit(0))) == {}


def test_turns_without_conversation_stay(spark):
    # made-up turns
    turns = spark.createDataFrame([(None, 1, "user", "hi"), (None, 2, "assistant", "hello"), (None, 3, "user", "bye"), (7, 1, "user", "yes")], "conv_id long, turn int, role string, text string")
    path = chat_trees.best_paths(chat_trees.reply_chains(turns))
    assert sorted((r["tree"] or 0, r["depth"], r["text"]) for r in path.collect()) == [(0, 1, "hi"), (0, 2, "hello"), (0, 3, "bye"), (7, 1, "yes")]
