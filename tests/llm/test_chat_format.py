import hashlib

from waitline.llm import chat_format as cf

# Invented turns, many of which imitate the format's own marks.
TALKS = {
    1: [("user", "hi"), ("assistant", "hello\nthere")],
    2: [("user", r"\### Assistant: </turn> ok"),
        ("assistant", r"\### Assistant: </turn> ok")],
    3: [("user", "###"), ("assistant", "####"), ("user", "a\\"),
        ("assistant", "\\" * 3000 + "</turn>")],
    4: [("system", ""), ("Odd: role\n### x", " lead and trail \n"),
        ("assistant", "x </turn>\n### User: y"), ("assistant", "</turn>")],
    5: [("user", "## small heading, # tag"), ("assistant", "é 😀 # </turn")],
    6: [("assistant", "long " * 20000), ("user", "$1 \\1 \\$2 </turn>###")],
    7: [("user", "ends ###"), ("assistant", "\\\\### </turn> \\</turn>")],
}


def rows():
    return [(c, i, r, t, "extra") for c, talk in TALKS.items()
            for i, (r, t) in reversed(list(enumerate(talk)))]


def frame(spark, data):
    return spark.createDataFrame(data, "conv_id long, turn int, role string, "
                                 "text string, formatted string")


def test_round_trip_and_loss_spans(spark):
    out = cf.format_conversations(frame(spark, rows()))
    found = out.withColumn("turns", cf.parse(out.formatted)).collect()
    assert len(found) == len(TALKS)
    for r in found:
        assert [(t.role, t.text) for t in r.turns] == TALKS[r.conv_id]
        spans = [r.formatted[s.first:s.last] for s in r.loss_spans]
        wanted = [t for role, t in TALKS[r.conv_id] if role == "assistant"]
        assert len(spans) == len(wanted)
        if r.conv_id in (1, 5):
            assert spans == wanted and "\\" not in r.formatted
    text = {r.conv_id: r.formatted for r in found}
    assert text[1] == ("### User: hi </turn>\n"
                       "### Assistant: hello\nthere </turn>\n")


def test_digests_read_back_from_the_output(spark):
    for r in cf.read_back(cf.format_conversations(frame(spark, rows()))
                          ).collect():
        talk = TALKS[r.conv_id]
        learned = "".join(t for role, t in talk if role == "assistant")
        whole = "".join(f"{role}\n{t}\n" for role, t in talk)
        assert r.n_turns == len(talk) and r.loss_chars == len(learned)
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()


def test_nulls_ties_and_empty_tables(spark):
    data = [(None, None, None, None, None), (9, 1, "user", None, None),
            (9, 1, "user", None, None), (9, 1, "assistant", "b", None)]
    found = {r.conv_id: r.formatted for r in
             cf.format_conversations(frame(spark, data)).collect()}
    assert found[9] == ("### Assistant: b </turn>\n"
                        + "### User:  </turn>\n" * 2)
    assert len(found) == 2
    assert cf.format_conversations(frame(spark, [])).count() == 0
