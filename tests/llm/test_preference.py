from limes.llm.preference import preference_pairs

SCHEMA = "conv_id long, turn long, role string, text string, good string, prompt string"


def table(spark, turns):
    return spark.createDataFrame([(c, i, r, t, "x", "y") for c, i, r, t in turns], SCHEMA)


def test_prompt_is_the_longest_common_prefix(spark):
    # Invented chat turns.
    shared = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello")]
    chosen = table(spark, [*shared, (1, 2, "assistant", "Hi!"), (1, 3, "user", "Bye"), (2, 0, "user", "Same"),
                           (3, 0, "user", None), (3, 1, "assistant", "Long answer"), (4, 0, None, "alone"), (None, 0, "user", "x")])
    rejected = table(spark, [*shared, (1, 2, "assistant", "Go."), (2, 0, "user", "Same"), (3, 0, "user", ""), (5, 0, "user", "alone")])
    got = {r.conv_id: r for r in preference_pairs(chosen, rejected).collect()}
    assert set(got) == {1, 2, 3}
    render = lambda role, text: f"<|{role}|>\n{text}\n<|end|>\n"
    assert got[1].prompt == render("system", "Be kind.") + render("user", "Hello") and got[1].shared_turns == 2
    assert [tuple(s) for s in got[1].chosen] == [(render("assistant", "Hi!"), True), (render("user", "Bye"), False)]
    assert [tuple(s) for s in got[1].rejected] == [(render("assistant", "Go."), True)]
    assert got[2].prompt == render("user", "Same") and got[2].chosen == got[2].rejected == []
    assert got[3].prompt == render("user", "") and got[3].rejected == [] and len(got[3].chosen) == 1


def test_pairs_that_share_nothing_and_empty_tables(spark):
    a, b = table(spark, [(1, 0, "user", "a")]), table(spark, [(1, 0, "user", "b"), (1, 1, "assistant", "long " * 100_000)])
    r = preference_pairs(a, b).first()
    assert r.prompt == "" and len(r.chosen) == 1 and len(r.rejected) == 2
    assert preference_pairs(table(spark, []), b).count() == 0
