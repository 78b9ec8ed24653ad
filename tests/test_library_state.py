"""The bounded state of a library variant gives what a replay of all its changes gives."""

import random

from promptlens.streaming.stateful import current_row, note_change


def test_any_order_of_arrival_equals_a_replay():
    chance = random.Random(5)
    for _ in range(3000):
        snapshot = chance.choice([None, {"tier": 3, "text": "old"}])
        changes = [{"changed_us": chance.randrange(4), "change_id": i, "op": chance.choice(["insert", "update", "delete"]),
                    "tier": chance.choice([None, 1, 2]), "text": str(i)} for i in range(chance.randrange(6))]
        row = snapshot
        for change in sorted(changes, key=lambda c: (c["changed_us"], c["change_id"])):
            tier = change["tier"] if change["tier"] is not None else row and row["tier"]
            row = None if change["op"] == "delete" else {"tier": tier, "text": change["text"]}
        known = {"snapshot": snapshot, "last": None, "deleted": None, "tier": None}
        for change in chance.sample(changes, len(changes)) + changes[:2]:
            note_change(known, change)
        found = current_row(known)
        assert (found and (found["tier"], found["text"])) == (row and (row["tier"], row["text"]))
