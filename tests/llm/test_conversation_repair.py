"""Conversation repair against a search through all edits."""

import hashlib
import random
import re
from functools import cache

from tripmart.llm.conversation_repair import repair_conversations, report_conversations

SCHEMA = "id long, turn long, role string, text string, place string, edit int"


def expected(turns):
    """The report on one conversation: every way to edit it, the cheapest and then alphabetically first one taken."""
    seen, faults = set(), []
    for role, text in turns:
        visible = re.findall(r"[^\x20\x09-\x0D]", text or "")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)

    @cache
    def best(i, out, inserts):
        """Cost, edits and turns from turn i on, when the roles so far end with ``out``."""
        found = []
        fits = lambda role: {"": "su", "s": "u", "u": "a", "a": "u"}[out].find(role) >= 0
        if i == len(turns):
            found += [(0, "", ())] if out in ("", "a") else []
        else:
            role, text = turns[i]
            cost, edits, rows = best(i + 1, out, 0)
            found.append((3 + cost, "D" + edits, rows))
            if faults[i] not in ("blank", "duplicate"):
                extra = faults[i] == "truncated"
                options = [("K", 0, role)] + [("R", 2, new) for new in ("user", "assistant")]
                for edit, price, new in options:
                    if (new or "-")[:1] in ("s", "u", "a") and fits(new[0]):
                        cost, edits, rows = best(i + 1, new[0], 0)
                        found.append((price + extra + cost, edit + edits, (f"{new}:{text}", *rows)))
        if inserts < 3:
            for new in ("user", "assistant"):
                if fits(new[0]):
                    cost, edits, rows = best(i, new[0], inserts + 1)
                    found.append((2 + cost, "I" + edits, (f"{new}:", *rows)))
        return min(found) if found else (10**6, "", ())

    cost, audit, rows = best(0, "", 0)
    initials = [(role or "-")[:1] for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return [faults.count(f) for f in ("blank", "duplicate", "truncated")] + [illegal, cost, audit, hashlib.sha256("\n".join(rows).encode()).hexdigest()]


def test_repairs_are_the_cheapest_and_first_of_all(spark):
    # Made-up chats; every role and fault in any order.
    rng = random.Random(5)
    texts = ["Fine.", "Why?", "no end", "", " \t", None, "Go on! ", "été", "a" * 50_000 + "."]
    chats = [[(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""]), rng.choice(texts)) for _ in range(rng.randint(1, 11))] for _ in range(300)]
    rows = [(i, 2 * t + (t > 3), role, text, "x", 1) for i, chat in enumerate(chats) for t, (role, text) in enumerate(chat)]
    rng.shuffle(rows)
    found = report_conversations(repair_conversations(spark.createDataFrame(rows, SCHEMA), "id", "turn", "role", "text")).collect()
    assert len(found) == len(chats)
    for r in found:
        chat = chats[r.conversation]
        assert [r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.repaired_sha256] == expected(chat), chat
        assert r.gaps == len(chat) - 1 + (len(chat) > 4)


def test_turns_without_a_number_come_first(spark):
    rows = [(1, None, "system", "Be kind."), (1, None, "system", "Be kind."), (1, 5, "assistant", "Yes."), (1, 3, "user", "Really?"), (None, None, "user", "Hm.")]
    found = report_conversations(repair_conversations(spark.createDataFrame(rows, "id long, turn long, role string, text string"), "id", "turn", "role", "text"))
    assert {(r.conversation, r.gaps, r.duplicate, r.audit) for r in found.collect()} == {(1, 1, 1, "KDKK"), (None, 0, 0, "KI")}


def test_a_long_conversation_spans_batches(spark):
    # 25,000 made-up turns, in which every fifth answer is missing.
    turns = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(25_000) if i % 10 != 1]
    edits = repair_conversations(spark.createDataFrame(turns, "id long, turn long, role string, text string"), "id", "turn", "role", "text")
    r = report_conversations(edits).first()
    assert (r.cost, r.gaps, r.audit) == (5000, 2500, "KIKKKKKKKK" * 2500)
    assert edits.where("edit = 'I'").groupBy("role", "text").count().collect() == [("assistant", "", 2500)]


def test_no_conversations(spark):
    assert report_conversations(repair_conversations(spark.createDataFrame([], SCHEMA), "id", "turn", "role", "text")).collect() == []
