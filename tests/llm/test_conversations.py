"""Conversation repair against trying every edit, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from farestream.llm import conversations

SOUND = re.compile("(s?(ua)+)?")
WORDS = ["Hello.", "Fine!", "And you?", "cut off", "", " \t", None, "Hello. "]


def checked(messages: list[tuple]) -> list[str | None]:
    found, seen = [], set()
    for _, role, text in messages:
        bare = (text or "").strip(conversations.WHITE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append(fault)
    return found


def cheapest(messages: list[tuple]) -> tuple[int, str, list[str]]:
    """Cost, letters and repaired lines, found from the end by trying every edit at every place."""
    faults, n = checked(messages), len(messages)
    price, known = {"K": 0, "R": 3, "D": 4, "I": 3}, {}

    def best(i: int, roles: str, inserts: int) -> tuple[int, str, tuple]:
        # Only the last role counts from then on, and whether it stands alone.
        key = i, roles[-1:], len(roles) == 1, inserts
        if key in known:
            return known[key]
        ways = [(0, "", ())] if i == n and SOUND.fullmatch(roles) else []

        def go(letter: str, role: str, text: str | None, extra: int = 0) -> None:
            after = roles + role[:1]
            if re.fullmatch("s?(ua)*u?", after) and (role or letter == "D"):
                cost, letters, lines = best(i + (letter != "I"), after, inserts + 1 if letter == "I" else 0)
                ways.append((price[letter] + extra + cost, letter + letters, ((f"{role}:{text}",) if letter != "D" else ()) + lines))

        if inserts < 3:
            for role in ("user", "assistant"):
                go("I", role, "")
        if i < n:
            _, role, text = messages[i]
            go("D", "", None)
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                go("K", role or "", text, extra)
                for new in ("user", "assistant"):
                    go("R", new, text, extra)
        known[key] = min(ways, default=(10**9, "", ()))
        return known[key]

    cost, letters, lines = best(0, "", 0)
    return cost, letters, list(lines)


def expected(messages: list[tuple]) -> tuple:
    messages = sorted(messages, key=lambda m: (m[0] is not None, m[0] or 0, m[1] is not None, m[1] or "", m[2] is not None, m[2] or ""))
    cost, letters, lines = cheapest(messages)
    faults, turns = checked(messages), {m[0] for m in messages if m[0] is not None}
    initials = [(m[1] or "")[:1] for m in messages]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters, digest


def made_up(n: int) -> dict[int | None, list[tuple]]:
    draw = random.Random(7)
    roles = ["user", "assistant", "system", "user", "assistant", "tool", "", None]
    talks = {None: [(0, "user", "Hello."), (0, "user", "Hello."), (1, "assistant", "Fine!")], -5: [(3, None, None)]}
    talks[2**60 + 1] = [(None, "assistant", f"All by the same role {i}.") for i in range(9)]
    for key in range(n):
        few = roles[: draw.choice([2, 3, 8])]
        turns = [draw.choice([i, i, i, i + 1, None]) for i in range(draw.randint(1, 9))]
        talks[key] = [(t, draw.choice(few), draw.choice(WORDS[: draw.choice([4, 8])]) if draw.random() < 0.3 else f"Text {i}.") for i, t in enumerate(turns)]
    return talks


def test_repairs_are_the_cheapest_and_first_in_order(spark):
    talks = made_up(250)
    rows = [(key, t, r, x, "extra") for key, talk in talks.items() for t, r, x in talk]
    random.Random(1).shuffle(rows)
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, again string")
    found = {r[0]: tuple(r[1:]) for r in conversations.summaries(conversations.repair(messages)).collect()}
    assert found.keys() == talks.keys()
    for key, talk in talks.items():
        assert found[key] == expected(talk), talk


def test_spilled_conversation_is_repaired_like_a_held_one(monkeypatch):
    def edits() -> list[tuple]:
        held, front = conversations._Held(), ((0, 0), None, None, None)
        for i in range(1000):  # one role throughout: the edits stay open until the end
            front, _, note = conversations.advance(front, "a", "truncated" if i % 7 == 0 else None)
            held.add((str(i), None, "assistant", f"Text {i}."), note)
        return list(conversations._edited("1", held, front))

    whole = edits()
    monkeypatch.setattr(conversations, "HELD_MESSAGES", 64)
    assert edits() == whole
    kept = "".join(r[6][0] for r in whole if r[2] != "D")
    assert SOUND.fullmatch(kept) and len(whole) >= 1000


def test_repaired_rows_keep_their_turns_and_texts(spark):
    rows = [(1, 0, "user", "Hi there."), (1, 2, "user", "Are you there?"), (1, 3, "assistant", "Yes."), (2, 0, "assistant", "")]
    found = conversations.repair(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    got = [tuple(r) for r in found.orderBy("conv_id", "step").drop("fault", "old_role").collect()]
    assert got == [
        (1, 0, "K", 0, "user", "Hi there."), (1, 1, "I", None, "assistant", ""),
        (1, 2, "K", 2, "user", "Are you there?"), (1, 3, "K", 3, "assistant", "Yes."), (2, 0, "D", 0, None, None),
    ]


def test_no_messages_no_rows(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.summaries(conversations.repair(none)).count() == 0
    assert conversations.faults(none.withColumn("fault", F.lit(1))).columns == ["conv_id", "turn", "fault", "role", "text"]
