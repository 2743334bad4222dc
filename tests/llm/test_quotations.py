from payables.llm.quotations import reply_order


def test_replies_are_linked_through_nested_quotations(spark):
    # A made-up mail thread.
    messages = [
        ("t", 0, "ann", "Shall we meet on Monday?\nOr on Tuesday?"),
        ("t", 1, "bob", "> Shall we  meet on monday\n\nMonday suits me."),
        ("t", 2, "cy", ">> Shall we meet on Monday?\n> Monday suits me.\nMe too."),
        ("t", 3, "dee", "> Or on Tuesday?\nRather Tuesday.\n> never said"),
        ("t", 4, "eve", "Who brings cake?"),
        ("t", 4, "eve", "Who brings cake?"),
        ("u", 5, "bob", "> Monday suits me.\nAnother thread."),
        (None, 1, None, "> x\ny"), ("t", None, "z", None),
    ]
    df = spark.createDataFrame([(*m, 1) for m in messages], "conv_id string, turn int, role string, text string, source int")
    rows = reply_order(df).collect()
    got = [(r.conv_id, r.turn, r.text, r.reply_to, r.quoted_lines, r.linked_lines) for r in rows]
    assert got == [
        (None, 1, "> x\ny", None, 1, 0),
        ("t", None, "", None, 0, 0),
        ("t", 0, "Shall we meet on Monday?\nOr on Tuesday?", None, 0, 0),
        ("t", 1, "Monday suits me.", 0, 1, 1),
        ("t", 2, "Me too.", 1, 2, 2),
        ("t", 3, "Rather Tuesday.\n> never said", 0, 2, 1),
        ("t", 4, "Who brings cake?", None, 0, 0),
        ("u", 5, "> Monday suits me.\nAnother thread.", None, 1, 0),
    ]
    assert reply_order(df.limit(0)).collect() == []


def test_code_and_quotations_from_elsewhere_stay_as_they_are(spark):
    code = "Try this:\n\n    def f():\n        return 1"  # a made-up answer
    poem = "The poet says:\n> Rain, rain\n>   go away\nNice?"
    messages = [("t", 0, code), ("t", 1, f"{poem}\n\n"), ("t", 2, ">     def f():\n>\n>         return 1\n\n    f()")]
    df = spark.createDataFrame([(c, t, "x", m) for c, t, m in messages], "conv_id string, turn int, role string, text string")
    assert [(r.text, r.reply_to) for r in reply_order(df).collect()] == [(code, None), (poem, None), ("    f()", 0)]


def test_a_repeated_line_comes_from_its_latest_earlier_holder(spark, monkeypatch):
    monkeypatch.setattr("payables.llm.quotations.TURNS", 4)
    turns = {0: "Thanks.", 2: "Thanks.", 3: "> Thanks.\nSure.", 9: "Thanks.", 10: "> Thanks.\nx", 21: "> Thanks.\ny\nThanks."}
    df = spark.createDataFrame([("t", t, "x", m) for t, m in turns.items()], "conv_id string, turn int, role string, text string")
    assert {r.turn: r.reply_to for r in reply_order(df).collect()} == {0: None, 2: None, 3: 2, 9: None, 10: 9, 21: 9}
