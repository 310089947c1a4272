"""Chat windows: round trip, budget, repeated turns and loss masks. All turns are made up for the tests."""

import random

from marketlens.llm import chat


def formatted(spark, rows, **options):
    return chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), **options)


def test_round_trip_with_control_strings(spark):
    rng = random.Random(1)
    bits = ["<|im_end|>", "<|im_start|>", "<", "|", "\\", "<\\|", "\n", "assistant", "é$1", " ", "word " * 9]
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(1, 12)):
            role = "system" if turn == 0 and conv % 3 == 0 else "assistant" if turn % 2 else "user"
            rows.append((conv, turn, role, rng.choice([None, "".join(rng.choices(bits, k=rng.randrange(12)))])))
    rng.shuffle(rows)
    windows = formatted(spark, rows, budget=60, history=2)
    read = {r.conv_id: r for r in chat.read_chats(windows).collect()}
    made = windows.collect()
    assert len(read) == 60 and len(made) > 100
    for conv in range(60):
        turns = [(role, text or "") for _, _, role, text in sorted((r for r in rows if r[0] == conv), key=lambda r: r[1])]
        assert [tuple(t) for t in read[conv].turns] == turns
        assert read[conv].learned == "".join(text for role, text in turns if role == "assistant")
        assert read[conv].chars == sum(len(w.text) for w in made if w.conv_id == conv)


def test_windows_keep_the_system_turn_and_the_budget(spark):
    rows = [(1, 0, "system", "S" * 20)] + [(1, t, "assistant" if t % 2 == 0 else "user", f"{t}".ljust(40, ".")) for t in range(1, 12)]
    windows = sorted(formatted(spark, rows, budget=80, history=2).collect(), key=lambda w: w.window)
    assert len(windows) > 2
    for w in windows:
        turns = w.text.split(chat.START)[1:]
        assert turns[0].startswith("system\n") and len(turns) > w.repeated
        assert sum(-(-(len(t) + len(chat.START)) // 4) for t in turns) <= 80
        new = [t for t in turns[w.repeated :] if t.startswith("assistant")]
        assert [w.text[s.start : s.start + s.length] for s in w.loss] == [t[len("assistant\n") : -len(chat.END) - 1] for t in new]
    assert all(w.repeated >= 2 for w in windows[1:])


def test_odd_rows(spark):
    rows = [(None, 1, "user", "a"), (None, 1, "user", "a"), (2, None, None, None), (3, 0, "assistant", "x" * 5000)]
    read = {r.conv_id: r for r in chat.read_chats(formatted(spark, rows, budget=50)).collect()}
    assert [tuple(t) for t in read[None].turns] == [("user", "a")] * 2
    assert [tuple(t) for t in read[2].turns] == [("", "")]
    assert read[3].learned == "x" * 5000
    assert formatted(spark, rows[:1]).limit(0).collect() == []
    assert chat.read_chats(formatted(spark, [])).collect() == []
