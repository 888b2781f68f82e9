"""Conversation windows, read back and compared with their source. All turns
are made up for these tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from stablewatch.llm.chat_windows import chat_windows, escaped, unescaped, window_turns
from stablewatch.llm.jobs import conversation_windows

SCHEMA = "conv_id long, turn long, role string, text string, tokens long, start int, conv string"


def frame(spark, rows):
    return spark.createDataFrame([(*r, 5, "x") for r in rows], SCHEMA)


def test_escaping_is_reversible(spark):
    texts = ["", "~", "~0", "~1turn", "~~1", "<turn", "~<turn user>\n", "</turn>\n", "a < b </b> \\<turn", "~2\n~", "~01~<</turn>"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escaped(F.col("t")).alias("e"))
    for row in df.withColumn("back", unescaped(F.col("e"))).collect():
        assert row.back == row.t
        assert "<turn" not in row.e and "</turn" not in row.e


@pytest.fixture(scope="module")
def dialogue():
    """One long conversation whose turns have 1 to 40 tokens, system turn first."""
    rows = [(1, 0, "system", "Be brief.", 4)]
    for n in range(1, 200):
        rows.append((1, n, "assistant" if n % 2 == 0 else "user", f"turn {n} <turn x>", n * 7 % 40 + 1))
    return rows


def test_windows_keep_budget_history_and_targets(spark, dialogue):
    df = frame(spark, dialogue).repartition(5)
    windows = sorted(window_turns(chat_windows(df, tokens=F.col("tokens"), budget=100, history=30, slice_turns=16)).collect(), key=lambda w: w.first_token)
    sizes = {text: n for _, _, _, text, n in dialogue}
    assert len(windows) > 20
    seen = []
    for w in windows:
        shown = [t.split(">\n", 1)[1] for t in w.text.split("</turn>\n")[:-1]]
        shown = [t.replace("~1turn", "<turn") for t in shown]
        repeated = shown[: w.repeated]
        assert shown[0] == "Be brief."
        assert sum(sizes[t] for t in shown) <= 100
        if seen:
            # Besides the system turn, history is the longest run of turns just before that fits.
            history = repeated[1:]
            assert history == (seen[-len(history) :] if history else [])
            assert sum(sizes[t] for t in history) <= 30
            more = seen[-len(history) - 1 :]
            assert more[0] == "Be brief." or sum(sizes[t] for t in more) > 30
        assert [t.text for t in w.turns] == shown[w.repeated :]
        assert list(w.answers) == [t.text for t in w.turns if t.role == "assistant"]
        seen += shown[w.repeated :]
    assert seen == [text for _, _, _, text, _ in dialogue]


def test_digests_match_the_source(spark, dialogue):
    marks = r"\### Assistant: </turn> ok"
    rows = [r[:4] for r in dialogue]
    rows += [(2, 0, "user", marks), (2, 1, "assistant", marks), (3, 0, "assistant", None), (4, 1, None, "é𝄞"), (4, None, "assistant", "last"), (4, 0, "a>\nb", "")]
    rows += [(5, 0, "assistant", "twice"), (5, 0, "assistant", "twice"), (None, 0, "assistant", "x" * 100_000), (None, 1, "user", "y")]
    df = frame(spark, [(*r, 1) for r in rows])
    found = {r.conv_id: r for r in conversation_windows(df).collect()}
    for conv in (1, 2, 3, 4, 5, None):
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is None, r[1]))
        turns = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        answers = "".join(text or "" for _, _, role, text in own if role == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert found[conv][1:5] == (len(own), digest(turns), len(answers), digest(answers)), conv
    assert conversation_windows(df.limit(0)).count() == 0
