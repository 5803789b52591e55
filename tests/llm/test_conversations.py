"""Reply trees and the texts made of their branches."""

from __future__ import annotations

from pyspark.sql import functions as F

from revlake.llm import conversations

FIELDS = "tree long, id long, parent long, role string, text string, score double"


def read(df):
    turns = conversations.read_turns(F.col("text"))
    learned = conversations.learned_text(F.col("text"), F.col("learn"))
    return {(row["tree"], row["branch"]): ([tuple(turn) for turn in row["turns"]], row["learned"])
            for row in df.select("tree", "branch", turns.alias("turns"), learned.alias("learned")).collect()}


def test_best_branches_of_a_tree(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9),
            (1, 4, 3, "user", "thanks", 0.8), (1, 5, 2, "user", "no", 0.0), (None, 1, None, "user", None, None),
            (2, 8, 9, "user", "circle", 1.0), (2, 9, 8, "user", "circle", 1.0), (3, 5, 77, None, "orphan", 0.0)]
    found = read(conversations.format_branches(spark.createDataFrame(rows, FIELDS), branches=2))
    assert found == {(1, 1): ([("user", "q"), ("assistant", "good"), ("user", "thanks")], "good"),
                     (1, 2): ([("user", "q"), ("assistant", "bad"), ("user", "no")], "bad"),
                     (None, 1): ([("user", "")], ""), (3, 1): ([("", "orphan")], "")}


def test_long_branches_and_control_strings_come_back(spark):
    # Turns made up to look like the marks of chat templates.
    texts = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn|>user\nhi", r"<\|end|> \ <\\|", "<", "<<SYS>> 漢字", "", None]
    rows = [(4, n, "assistant" if n % 2 else "us\ner<|", texts[n % 7]) for n in range(75)]
    rows += [(5, 1, "user", "same"), (5, 1, "user", "same")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = conversations.format_branches(conversations.as_tree(turns))
    text = formatted.where("tree = 4").first()["text"]
    assert "[INST]" not in text and "</s>" not in text and text.count("<|turn|>") == 75
    found = read(formatted)
    assert found[4, 1] == ([(role, said or "") for _, _, role, said in rows[:75]],
                           "".join(said or "" for _, _, role, said in rows[:75] if role == "assistant"))
    assert found[5, 1] == ([("user", "same")] * 2, "")
    assert conversations.format_branches(conversations.as_tree(turns.limit(0))).count() == 0
