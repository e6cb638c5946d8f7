"""Conversation repair against a plain recursion over all edits. The chat turns are made up for the tests."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from building_analytics.llm import conversation_repair as repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, fault string, copy string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "z", None) for r in rows], SCHEMA)


def plain_edits(kinds):
    """Cheapest and first edits by trying all of them; sound beginnings are told by a pattern, not by states."""

    @lru_cache(None)
    def best(done, tail, inserted):
        found = []
        if done == len(kinds) and re.fullmatch(r"(s?(ua)+)?", tail):
            found.append((0, ""))

        def go(edit, cost, done, initial, inserted=0):
            after = tail + initial
            if re.fullmatch(r"s?(ua)*u?", after):
                after = re.sub(r"(ua){2,}", "ua", after)
                rest = best(done, after, inserted)
                if rest:
                    found.append((cost + rest[0], edit + rest[1]))

        if inserted < 3:
            for role in "ua":
                go("I", 2, done, role, inserted + 1)
        if done < len(kinds):
            kind = kinds[done]
            go("D", 3, done + 1, "")
            if kind != "x":
                go("K", kind.isupper(), done + 1, kind.lower())
                for role in "ua":
                    go("R", 2 + kind.isupper(), done + 1, role)
        return min(found, default=None)

    return best(0, "", 0)[1]


def test_edits_match_trying_all():
    rng = random.Random(4)
    cases = [a + b for a in ["", *"sSuUaAoOx"] for b in ["", *"sSuUaAoOx"]]
    cases += ["".join(rng.choice("suuuaaaUAox") for _ in range(rng.randint(3, 14))) for _ in range(400)]
    for kinds in cases:
        assert repair.cheapest_edits(kinds) == plain_edits(kinds), kinds


def test_long_conversations_take_linear_time():
    assert repair.cheapest_edits("ua" * 20_000) == "K" * 40_000
    assert len(repair.cheapest_edits("uuoxa" * 4_000)) >= 20_000


CHAT = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello there."), (1, 2, "assistant", "Hi!"),
    (2, 3, "user", "What is the time"), (2, 5, "user", "What is the time"), (2, 9, "assistant", "Noon. "),
    (3, None, "user", "No number."), (3, None, None, "Nobody."), (3, 4, "assistant", " \n"),
    (4, 1, None, None), (4, 1, None, None),
    (5, 0, "assistant", "Both."), (5, 0, "user", "One."), (5, 0, "user", "One."),
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_report(spark):
    more = spark.createDataFrame([(9,), (9,), (1,)], "conv_id bigint")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair.report(table(spark, CHAT), more).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.\nuser:Hello there.\nassistant:Hi!")),
        2: (4, 0, 1, 1, 1, 4, "KDK", sha("user:What is the time\nassistant:Noon. ")),
        3: (0, 1, 0, 0, 1, 7, "RRD", sha("user:Nobody.\nassistant:No number.")),
        4: (0, 2, 0, 0, 1, 6, "DD", sha("")),
        5: (0, 0, 1, 0, 1, 7, "IKKDI", sha("user:\nassistant:Both.\nuser:One.\nassistant:")),
        9: (0, 0, 0, 0, 0, 0, "", sha("")),
    }


def test_repaired_turns(spark):
    rows = repair.repair(table(spark, CHAT)).collect()
    kept = sorted((r["conv_id"], r["step"], r["role"], r["text"]) for r in rows if r["edit"] != "delete" and r["conv_id"] in (2, 5))
    assert [k[2:] for k in kept] == [
        ("user", "What is the time"), ("assistant", "Noon. "),
        ("user", ""), ("assistant", "Both."), ("user", "One."), ("assistant", ""),
    ]
    assert sum(r["edit"] != "insert" for r in rows) == len(CHAT)


@pytest.mark.parametrize("function", [repair.repair, repair.report])
def test_empty_table_and_missing_ids(spark, function):
    assert function(table(spark, []).limit(0)).count() == 0
    assert {r["conv_id"] for r in function(table(spark, [(None, 0, "user", "x" * 300_000), (None, 1, "assistant", "Fine.")])).collect()} == {None}


def test_one_conversation_with_most_turns(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(30_000)] + CHAT
    got = {r["conv_id"]: r for r in repair.report(table(spark, rows)).collect()}
    assert got[7]["audit"] == "K" * 30_000 and got[7]["cost"] == 0
    assert got[7]["repaired_sha256"] == sha("\n".join(f"{r}:{t}" for _, _, r, t in rows[:30_000]))
