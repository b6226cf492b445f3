"""Replays of the statement log against a step-by-step model."""

import random

from relata.plans import access
from relata.plans.access import PRIVILEGES, current_grants, effective_privileges, final_owners, offboard_roles
from relata.sources.schemas import SCHEMAS


def _log(spark, statements):
    """Made-up statements (action, role, target, privilege), numbered in order."""
    rows = [(seq, action, role, target, privilege, "table", None)
            for seq, (action, role, target, privilege) in enumerate(statements, 1)]
    return spark.createDataFrame(rows, SCHEMAS["access_log"])


def _replayed(statements):
    owner, held, changes = {}, set(), set()
    for seq, (action, role, target, privilege) in enumerate(statements, 1):
        if action == "create_table":
            owner.setdefault(target, role)
        elif action in ("grant", "revoke"):
            objects = list(owner) if target == "*" else [target] if target in owner else []
            named = {(role, o, p) for o in objects for p in (PRIVILEGES if privilege == "ALL" else [privilege])}
            held = held | named if action == "grant" else held - named
        elif target not in (None, role):
            changes |= {(seq, o, "OWNERSHIP", role, target) for o in owner if owner[o] == role}
            changes |= {(seq, o, p, role, None) for r, o, p in held if r == role}
            owner = {o: target if r == role else r for o, r in owner.items()}
            held = {h for h in held if h[0] != role}
    return owner, changes


def test_offboarding_matches_a_serial_replay(spark):
    rng = random.Random(5)
    roles, objects = ["ann", "bob", "cy", "dee"], [f"t{i}" for i in range(8)]
    statements = []
    for _ in range(300):
        action = rng.choice(["create_table", "grant", "grant", "revoke", "reassign_owned"])
        target = {"create_table": objects, "reassign_owned": [*roles, None]}.get(action, [*objects, "*"])
        privilege = rng.choice([*PRIVILEGES, "ALL"]) if action in ("grant", "revoke") else None
        statements.append((action, rng.choice(roles), rng.choice(target), privilege))
    owner, changes = _replayed(statements)
    log = _log(spark, statements)
    got = [tuple(r) for r in offboard_roles(log).collect()]
    assert len(got) == len(changes) and set(got) == changes
    assert {r.object: r.owner for r in final_owners(log).collect()} == owner


def test_long_chain_of_owners(spark):
    statements = [("create_table", "r0", "t", None)]
    statements += [("reassign_owned", f"r{i}", f"r{i + 1}", None) for i in range(500)]
    assert [r.owner for r in final_owners(_log(spark, statements)).collect()] == ["r500"]


def _mixed_statements(seed):
    """Made-up statements on few roles and objects, many of them on '*'."""
    rng = random.Random(seed)
    roles, objects = [f"r{i}" for i in range(6)], [f"t{i}" for i in range(12)]
    statements = [("create_role", r, None, None) for r in roles[1:]]
    for _ in range(200):
        action = rng.choice(["create_table", "grant", "grant", "revoke"])
        target = rng.choice(objects if action == "create_table" else [*objects, "*", "*"])
        privilege = rng.choice([*PRIVILEGES, "ALL"]) if action != "create_table" else None
        statements.append((action, rng.choice(roles), target, privilege))
    return roles, statements


def _held(statements):
    """The owners and direct privileges after each statement in turn."""
    owner, held = {}, set()
    for action, role, target, privilege in statements:
        if action == "create_table":
            owner.setdefault(target, role)
        elif action in ("grant", "revoke"):
            objects = list(owner) if target == "*" else [target] if target in owner else []
            named = {(role, o, p) for o in objects for p in (PRIVILEGES if privilege == "ALL" else [privilege])}
            held = held | named if action == "grant" else held - named
    return owner, held


def test_privileges_match_a_serial_replay(spark, monkeypatch):
    monkeypatch.setattr(access, "BLOCK", 5)
    monkeypatch.setattr(access, "ROWS_PER_TASK", 50)
    for seed in (1, 2):
        roles, statements = _mixed_statements(seed)
        statements += [("grant_role", "r1", "r2", None), ("grant_role", "r2", "r0", None)]
        owner, held = _held(statements)
        log = _log(spark, statements)
        got = [tuple(r) for r in current_grants(log).collect()]
        assert len(got) == len(held) and set(got) == held
        usable = held | {(r, o, p) for r, above in (("r1", ("r2", "r0")), ("r2", ("r0",)))
                         for a, o, p in held if a in above}
        usable |= {(r, o, p) for o, r in owner.items() for p in PRIVILEGES}
        usable = {u for u in usable if u[0] != "r0"}  # never created
        got = [tuple(r) for r in effective_privileges(log).collect()]
        assert len(got) == len(usable) and set(got) == usable


def test_a_statement_on_all_objects_stays_one_span(spark):
    """300 made-up objects, of which one is taken back."""
    statements = [("create_table", "ann", f"t{i}", None) for i in range(300)]
    statements += [("grant", "bob", "*", "SELECT"), ("revoke", "bob", "t100", "SELECT")]
    log = _log(spark, statements)
    spans, _ = access.granted_spans(log, access._privilege_rows(log), [])
    assert sorted((r["first"], r["last"]) for r in spans.collect()) == [(0, 99), (101, 299)]
    assert current_grants(log).count() == 299


def test_departures_remove_spans_of_objects(spark):
    """300 made-up objects granted to a role that leaves, and granted again."""
    statements = [("create_table", "ann", f"t{i}", None) for i in range(300)]
    statements += [("grant", "bob", "*", "SELECT"), ("reassign_owned", "bob", "cy", None),
                   ("grant", "bob", "*", "DELETE")]
    log = _log(spark, statements)
    rows = access.with_next_move(access._privilege_rows(log), "role", "seq", access.ownership_moves(log))
    spans, _ = access.granted_spans(log, rows, ["next_seq"])
    assert {(r.privilege, r.next_seq, r["first"], r["last"]) for r in spans.collect()} \
        == {("SELECT", 302, 0, 299), ("DELETE", None, 0, 299)}
    assert {(r.seq, r.privilege) for r in offboard_roles(log).collect()} == {(302, "SELECT")}
