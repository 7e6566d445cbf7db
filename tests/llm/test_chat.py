from kassa.llm import chat

SCHEMA = "conv_id long, turn long, message long, seq long, kind string, role string, text string"


def test_events_become_messages(spark):
    """Made-up conversations, with texts that look like template markers."""
    events = [
        (1, 0, 1, 0, "delta", "user", "he"),
        (1, 0, 1, 1, "delta", None, "llo"),
        (1, 1, 2, 0, "delta", "assistant", "bad"),
        (1, 1, 2, 3, "delta", "assistant", "r\\<|end|>"),
        (1, 1, 2, 1, "regenerate", "assistant", None),
        (1, 1, 2, 2, "delta", "assistant", "bette"),
        (1, 2, 3, 0, "delta", "user", "typo"),
        (1, 2, 3, 1, "edit", "user", "[INST] no typo [/INST]"),
        (2, None, 9, None, "delta", None, None),
    ]
    rendered = chat.render(chat.final_messages(spark.createDataFrame(events, SCHEMA).repartition(5)))
    rows = {r["conv_id"]: r for r in rendered.select("conv_id", chat.formatted(rendered["pieces"]).alias("text"), chat.learned(rendered["pieces"]).alias("loss")).collect()}
    assert rows[1]["loss"] == "better\\<|end|>"
    assert rows[1]["text"].count("<|end|>") == 3 and "[INST]" not in rows[1]["text"]
    back = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in rendered.select("conv_id", chat.read_turns(chat.formatted(rendered["pieces"])).alias("turns")).collect()}
    assert back == {1: [("user", "hello"), ("assistant", "better\\<|end|>"), ("user", "[INST] no typo [/INST]")], 2: [("", "")]}


def test_no_events(spark):
    assert chat.digests(chat.render(chat.final_messages(spark.createDataFrame([], SCHEMA)))).count() == 0
