"""Conversation repair against a plain search over all edits.  All turns are made up for the tests."""

import hashlib
import random
from functools import cache

import pytest

from martlet.llm import conversations
from martlet.llm.conversations import Turn, cheapest_repair

ROWS = "conv_id long, turn long, role string, text string, place string, audit string"


def plain_repair(turns):
    """(cost, edits) of the cheapest repair, the first by letters, trying every edit; two insertions
    in a row at most, as more never pay."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(at, last, inserted):
        ways = [(0, "")] if at == len(turns) and last in ("", "a") else []
        new = "a" if last == "u" else "u"

        def way(letter, cost, *to):
            rest = best(*to)
            if rest:
                ways.append((cost + rest[0], letter + rest[1]))

        if inserted < 2:
            way("I", 2, at, new, inserted + 1)
        if at < len(turns):
            initial, unusable, truncated = turns[at]
            way("D", 3, at + 1, last, 0)
            if not unusable:
                way("R", 2 + truncated, at + 1, new, 0)
                if initial in follows[last]:
                    way("K", truncated, at + 1, initial, 0)
        return min(ways, default=None)

    return best(0, "", 0)


def test_auction_equals_plain_search():
    rng = random.Random(8)
    for _ in range(3000):
        turns = []
        for _ in range(rng.randint(0, 9)):
            unusable = rng.random() < 0.2
            turns.append(Turn(rng.choice("suuaaa x"), unusable, not unusable and rng.random() < 0.2))
        assert cheapest_repair(turns) == plain_repair(turns)


def test_a_long_conversation_takes_time_in_proportion():
    turns = [Turn("ua"[i % 2], i % 7 == 0, i % 5 == 1 and i % 7 != 0) for i in range(30_000)]
    cost, audit = cheapest_repair(turns)
    assert len(audit) - audit.count("I") == len(turns) and cost > 0


@pytest.fixture(scope="module")
def talk(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),  # sound
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 3, "assistant", "Because it"),  # repeated, cut off, gap
        (3, 5, "assistant", " \t"), (3, None, None, None),  # nothing usable
        (4, None, "user", "First."), (4, 7, "user", "Then."), (None, 1, "user", "Lost."),
        (5, 1, "user", "a\nb. \n"), (5, 2, "tool", "c!")]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], ROWS)  # two columns clash with results


def test_faults_and_repaired_turns(spark, talk):
    plans = conversations.repair_plans(talk)
    found = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 1, 4, "KDK"), 3: (0, 2, 0, 0, 1, 6, "DD"),
                     4: (0, 0, 0, 0, 1, 2, "KR"), None: (0, 0, 0, 0, 0, 2, "KI"), 5: (0, 0, 0, 0, 1, 2, "KR")}
    turns = {}
    for r in conversations.repaired_turns(talk, plans).orderBy("conv_id", "place").collect():
        turns.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert turns == {1: [("system", "Be brief."), ("user", "Why?"), ("assistant", "So.")],
                     2: [("user", "Why?"), ("assistant", "Because it")],
                     4: [("user", "First."), ("assistant", "Then.")], None: [("user", "Lost."), ("assistant", "")],
                     5: [("user", "a\nb. \n"), ("assistant", "c!")]}


def test_report_covers_conversations_without_turns(spark, talk):
    ids = talk.select("conv_id").union(spark.createDataFrame([(9,)], "conv_id long"))
    found = {r["conv_id"]: r for r in conversations.repair_report(talk, ids).collect()}
    assert set(found) == {1, 2, 3, 4, 5, 9, None}
    assert tuple(found[9])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found[3]["repaired_sha256"] == hashlib.sha256().hexdigest()
    assert found[2]["repaired_sha256"] == hashlib.sha256(b"user:Why?\nassistant:Because it").hexdigest()
    assert conversations.repair_report(talk.where("turn > 99"), ids.where("conv_id > 99")).count() == 0
