"""Access audit over the ordered statement log (access_log).

Replays create, grant, revoke, role-membership and ownership statements by
``seq`` to answer who can do what. Each replay is set-based: "latest
statement wins" is a grouped ``max`` over (seq, action) per key, membership
closure is a frontier expansion, and chains of ownership moves are followed
by doubling, apart from the objects that go through them.

A statement on '*' covers all objects created before it, so what roles hold can
be far larger than the log. Objects are numbered in order of creation, and
privileges are worked out as spans of these numbers. Only the finished spans
are written out object by object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relata.operators.hierarchy import transitive_closure
from relata.operators.ids import value_before, weight_before
from relata.operators.storage import commit_table_set
from relata.session import ensure_checkpoint_dir
from relata.sources import reads

# Table privileges, and what ALL expands to.
PRIVILEGES = ["SELECT", "INSERT", "UPDATE", "DELETE"]
CREATE_ACTIONS = ["create_table", "create_view"]
# Objects whose names travel together when spans are written out.
BLOCK = 4096
# Rows that one task writes out, about.
ROWS_PER_TASK = 5_000_000


def created_objects(access_log: DataFrame) -> DataFrame:
    """``object, object_kind, owner, created_seq``: first creation wins."""
    first = F.min(F.struct("seq", "role", "object_kind")).alias("_first")
    return (access_log.filter(F.col("action").isin(*CREATE_ACTIONS) & F.col("target").isNotNull())
            .groupBy(F.col("target").alias("object")).agg(first)
            .select("object", F.col("_first.object_kind").alias("object_kind"),
                    F.col("_first.role").alias("owner"), F.col("_first.seq").alias("created_seq")))


def created_roles(access_log: DataFrame) -> DataFrame:
    """``role, is_superuser`` from each role's first create_role row."""
    first = F.min(F.struct("seq", "is_superuser")).alias("_first")
    return access_log.filter(F.col("action") == "create_role").groupBy("role").agg(first) \
        .select("role", F.coalesce(F.col("_first.is_superuser"), F.lit(False)).alias("is_superuser"))


def _privilege_rows(access_log: DataFrame) -> DataFrame:
    """Grant and revoke rows with ALL expanded to the four privileges."""
    rows = access_log.filter(F.col("action").isin("grant", "revoke") & F.col("target").isNotNull()
                             & F.col("privilege").isNotNull())
    privs = F.when(F.col("privilege") == "ALL", F.array(*[F.lit(p) for p in PRIVILEGES])) \
             .otherwise(F.array(F.col("privilege")))
    return rows.select("seq", "action", "role", "target", F.explode(privs).alias("privilege"))


def granted_spans(access_log: DataFrame, rows: DataFrame, period: list[str]) -> tuple[DataFrame, DataFrame]:
    """What roles hold where the last of the statements ``rows`` in a period
    is a grant: ``role, privilege``, the ``period`` columns, and ``first`` and
    ``last`` object of a span; with the objects (``object, position``).

    A statement on a named object counts only once the object exists. A
    statement on '*' applies to the objects existing at its seq; for one
    (role, privilege), only its newest '*' statement can be the latest for
    any object. Later statements on named objects cut its span or add to it.
    """
    key = ["role", "privilege", *period]
    newest = rows.filter(F.col("target") == "*").groupBy(*key).agg(F.max(F.struct("seq", "action")).alias("_s")) \
                 .select(*key, F.col("_s.seq").alias("star_seq"), F.col("_s.action").alias("star_action"),
                         (2 * F.col("_s.seq")).alias("_at"), F.lit(0).cast("bigint").alias("_n"))
    created = created_objects(access_log).select(
        "object", "created_seq", (2 * F.col("created_seq") + 1).alias("_at"), F.lit(1).cast("bigint").alias("_n"))
    # The objects before an object are its number; those before a '*' statement are its reach.
    placed = weight_before(created.unionByName(newest, allowMissingColumns=True), [], "_at", "_n", "position").checkpoint()
    objects = placed.filter(F.col("object").isNotNull()).select("object", "position", "created_seq")
    stars = placed.filter(F.col("object").isNull()) \
                  .select(*key, "star_seq", "star_action", F.col("position").alias("reach"))

    named = rows.filter(F.col("target") != "*").join(objects, F.col("target") == F.col("object")) \
        .filter(F.col("seq") > F.col("created_seq")).groupBy(*key, "position") \
        .agg(F.max(F.struct("seq", "action")).alias("_l")).select(*key, "position", "_l.*")
    over = stars.select(*[F.col(c).alias(f"_{c}") for c in key], "star_seq", "star_action", "reach")
    newer = F.col("star_seq").isNull() | (F.col("seq") > F.col("star_seq")) \
        | ((F.col("seq") == F.col("star_seq")) & (F.col("action") > F.col("star_action")))
    covered = F.coalesce((F.col("star_action") == "grant") & (F.col("position") < F.col("reach")), F.lit(False))
    later = named.join(over, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key], "left").filter(newer) \
                 .select(*key, "position", "action", "reach", covered.alias("covered")).checkpoint()
    single = later.filter((F.col("action") == "grant") & ~F.col("covered")) \
                  .select(*key, F.col("position").alias("first"), F.col("position").alias("last"))
    cuts = later.filter((F.col("action") == "revoke") & F.col("covered")).select(*key, "position", "reach")
    starts = stars.filter(F.col("star_action") == "grant") \
                  .select(*key, F.lit(-1).cast("bigint").alias("position"), "reach")
    next_cut = F.lead("position").over(Window.partitionBy(*key).orderBy("position"))
    between = starts.unionByName(cuts).select(
        *key, (F.col("position") + 1).alias("first"), (F.coalesce(next_cut, F.col("reach")) - 1).alias("last"))
    return single.unionByName(between.filter(F.col("first") <= F.col("last"))), objects.select("object", "position")


def without_overlaps(spans: DataFrame) -> DataFrame:
    """The same objects for each ``role`` and ``privilege``, each in one span."""
    before = Window.partitionBy("role", "privilege").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    return spans.withColumn("first", F.greatest("first", F.max("last").over(before) + 1)) \
                .filter(F.col("first") <= F.col("last"))


def on_each_object(spans: DataFrame, objects: DataFrame) -> DataFrame:
    """One row with the ``object`` for each object of each span.

    The names, far fewer than the rows to write, are sent to every task in
    blocks; spans are cut at the blocks and dealt over as many tasks as their
    rows need.
    """
    spans = spans.checkpoint()
    n_rows = spans.agg(F.sum(F.col("last") - F.col("first") + 1)).first()[0] or 0
    names = objects.groupBy(F.expr(f"position div {BLOCK}").alias("_block")) \
                   .agg(F.array_sort(F.collect_list(F.struct("position", "object"))).alias("_held")) \
                   .select("_block", F.col("_held.object").alias("_names"))
    start = F.col("_block") * BLOCK
    pieces = spans.withColumn("_block", F.explode(F.expr(f"sequence(first div {BLOCK}, last div {BLOCK})"))) \
                  .withColumns({"_from": (F.greatest("first", start) - start).cast("int"),
                                "_to": (F.least("last", start + BLOCK - 1) - start).cast("int")}) \
                  .repartitionByRange(n_rows // ROWS_PER_TASK + 1, "_block", "role", "privilege")
    kept = [c for c in spans.columns if c not in ("first", "last")]
    return pieces.join(F.broadcast(names), "_block").select(
        *kept, F.explode(F.slice("_names", F.col("_from") + 1, F.col("_to") - F.col("_from") + 1)).alias("object"))


def direct_grants(access_log: DataFrame) -> DataFrame:
    """``role, object, privilege`` held directly after the replay."""
    spans, objects = granted_spans(access_log, _privilege_rows(access_log), [])
    return on_each_object(spans, objects).select("role", "object", "privilege")


@reads
def current_grants(access_log: DataFrame) -> DataFrame:
    """Net direct table privileges per role after replaying the log."""
    return direct_grants(access_log)


CURRENT_GRANTS_SQL = """
WITH objs AS (SELECT target AS object, MIN(seq) AS created_seq FROM access_log
              WHERE action IN ('create_table', 'create_view') AND target IS NOT NULL GROUP BY 1),
rows AS (SELECT seq, action, role, target, UNNEST(CASE WHEN privilege = 'ALL'
            THEN ['SELECT', 'INSERT', 'UPDATE', 'DELETE'] ELSE [privilege] END) AS privilege
         FROM access_log WHERE action IN ('grant', 'revoke') AND target IS NOT NULL AND privilege IS NOT NULL),
app AS (SELECT r.role, o.object, r.privilege, r.seq, r.action FROM rows r JOIN objs o
        ON (r.target = o.object OR r.target = '*') AND r.seq > o.created_seq),
latest AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY role, object, privilege ORDER BY seq DESC) AS rn FROM app)
SELECT role, object, privilege FROM latest WHERE rn = 1 AND action = 'grant'
"""


def membership_edges(access_log: DataFrame) -> DataFrame:
    """``member, parent`` pairs whose latest role statement is grant_role."""
    rows = access_log.filter(F.col("action").isin("grant_role", "revoke_role") & F.col("target").isNotNull())
    latest = rows.groupBy("role", "target").agg(F.max(F.struct("seq", "action")).alias("_l"))
    return latest.filter(F.col("_l.action") == "grant_role").select(
        F.col("role").alias("member"), F.col("target").alias("parent"))


@reads
def role_closure(access_log: DataFrame) -> DataFrame:
    """Every role with every role it belongs to, directly or indirectly, at
    the shortest depth."""
    edges = membership_edges(access_log).select(F.col("member").alias("child"), "parent")
    return transitive_closure(edges).select(
        F.col("node").alias("member"), "ancestor", F.col("depth").cast("int"))


ROLE_CLOSURE_SQL = """
WITH RECURSIVE e AS (
  SELECT role AS member, target AS parent FROM (
    SELECT role, target, action, ROW_NUMBER() OVER (PARTITION BY role, target ORDER BY seq DESC) AS rn
    FROM access_log WHERE action IN ('grant_role', 'revoke_role') AND target IS NOT NULL)
  WHERE rn = 1 AND action = 'grant_role'),
walk(member, ancestor, depth) AS (
  SELECT member, parent, 1 FROM e
  UNION ALL
  SELECT w.member, e.parent, w.depth + 1 FROM walk w JOIN e ON e.member = w.ancestor WHERE w.depth < 100)
SELECT member, ancestor, CAST(MIN(depth) AS INTEGER) AS depth FROM walk WHERE member <> ancestor
GROUP BY member, ancestor
"""


def ownership_moves(access_log: DataFrame) -> DataFrame:
    """``seq, old, new`` of each reassign_owned row that names another role."""
    ensure_checkpoint_dir(access_log.sparkSession)
    named = (F.col("action") == "reassign_owned") & (F.col("role") != F.col("target"))
    return access_log.filter(named).groupBy("seq", F.col("role").alias("old")) \
                     .agg(F.min("target").alias("new")).checkpoint()


def with_next_move(rows: DataFrame, role: str, since: str, moves: DataFrame) -> DataFrame:
    """Add ``next_seq``: when the first move away from the row's ``role``
    after ``since`` happened (NULL when none did)."""
    held = rows.withColumns({"_role": F.col(role), "_at": 2 * F.col(since) + 1})
    leaving = moves.select(F.col("old").alias("_role"), (2 * F.col("seq")).alias("_at"),
                           (-F.col("seq")).alias("_leaves"))
    # Later rows come first, so the greatest -seq so far is the nearest move.
    both = value_before(held.unionByName(leaving, allowMissingColumns=True), ["_role"], "_at",
                        "_leaves", "_nearest", "max", descending=True)
    return both.filter(F.col("_leaves").isNull()).withColumn("next_seq", -F.col("_nearest")) \
               .select(*rows.columns, "next_seq")


def _move_links(moves: DataFrame) -> DataFrame:
    """Each move (``old, seq``) with the ``owner`` that it leads to and the
    ``next_seq`` at which that owner's objects move on."""
    return with_next_move(moves, "new", "seq", moves) \
        .select("old", "seq", F.col("new").alias("owner"), "next_seq").checkpoint()


def _twice_as_far(links: DataFrame) -> DataFrame:
    """Links that lead over twice as many moves, or to the end of the chain."""
    onward = links.select(F.col("old").alias("owner"), F.col("seq").alias("next_seq"),
                          F.col("owner").alias("_owner"), F.col("next_seq").alias("_next"))
    return links.join(onward, ["owner", "next_seq"], "left").select(
        "old", "seq", F.coalesce("_owner", "owner").alias("owner"),
        F.col("_next").alias("next_seq")).checkpoint()


def final_owners(access_log: DataFrame) -> DataFrame:
    """``object, object_kind, owner`` after replaying reassign_owned rows.

    A move hands on all that its old owner holds, so the chain of moves after
    it is the same for every object. Chains are followed by doubling, in
    about log2 of the longest chain's length rounds; objects join the end of
    their chain once.
    """
    moves = ownership_moves(access_log)
    links = _move_links(moves)
    while not links.filter(F.col("next_seq").isNotNull()).isEmpty():
        links = _twice_as_far(links)
    ends = links.select(F.col("old").alias("owner"), F.col("seq").alias("next_seq"),
                        F.col("owner").alias("_last"))
    return with_next_move(created_objects(access_log), "owner", "created_seq", moves) \
        .join(ends, ["owner", "next_seq"], "left") \
        .select("object", "object_kind", F.coalesce("_last", "owner").alias("owner"))


def handovers(access_log: DataFrame) -> DataFrame:
    """``object, old, seq`` for every time that an object changed hands."""
    moves = ownership_moves(access_log)
    links = _move_links(moves)
    found = with_next_move(created_objects(access_log), "owner", "created_seq", moves) \
        .filter(F.col("next_seq").isNotNull()) \
        .select("object", F.col("owner").alias("old"), F.col("next_seq").alias("seq")).checkpoint()
    while True:
        # The links lead over as many moves as each object has in ``found``.
        further = found.join(links.filter(F.col("next_seq").isNotNull()), ["old", "seq"]) \
                       .select("object", F.col("owner").alias("old"), F.col("next_seq").alias("seq")).checkpoint()
        if further.isEmpty():
            return found
        found, links = found.unionByName(further), _twice_as_far(links)


@reads
def offboard_roles(access_log: DataFrame) -> DataFrame:
    """Offboard each role whose objects are reassigned to another role: its
    objects pass to the successor and the privileges it holds directly at
    that moment are removed. One row per object (privilege OWNERSHIP) and per
    removed privilege. Stores the changes with the owners and the direct
    privileges that remain at the end."""
    moves = ownership_moves(access_log)
    passed = handovers(access_log).join(moves, ["old", "seq"]).select(
        "seq", "object", F.lit("OWNERSHIP").alias("privilege"), F.col("old").alias("role"),
        F.col("new").alias("new_owner"))
    # Statements between two departures of a role decide what the later one removes.
    statements = with_next_move(_privilege_rows(access_log), "role", "seq", moves)
    spans, objects = granted_spans(access_log, statements, ["next_seq"])
    spans = spans.checkpoint()
    removed = on_each_object(spans.filter(F.col("next_seq").isNotNull()), objects).select(
        F.col("next_seq").alias("seq"), "object", "privilege", "role",
        F.lit(None).cast("string").alias("new_owner"))
    stored = commit_table_set(access_log.sparkSession, {
        "changes": passed.unionByName(removed),
        "owners": final_owners(access_log),
        "privileges": on_each_object(spans.filter(F.col("next_seq").isNull()), objects)
        .select("role", "object", "privilege"),
    }, "offboard_roles")
    return stored["changes"]


@reads
def reassign_ownership(access_log: DataFrame) -> DataFrame:
    """Final owner of every created object."""
    return final_owners(access_log)


REASSIGN_OWNERSHIP_SQL = """
WITH RECURSIVE objs AS (
  SELECT target AS object, arg_min(object_kind, seq) AS object_kind, arg_min(role, seq) AS owner,
         MIN(seq) AS since FROM access_log WHERE action IN ('create_table', 'create_view')
         AND target IS NOT NULL GROUP BY 1),
moves AS (SELECT seq, role, target FROM access_log WHERE action = 'reassign_owned' AND target IS NOT NULL),
walk(object, object_kind, owner, since, step) AS (
  SELECT object, object_kind, owner, since, 0 FROM objs
  UNION ALL
  SELECT w.object, w.object_kind, m.target, m.seq, w.step + 1 FROM walk w
  JOIN moves m ON m.role = w.owner AND m.seq = (SELECT MIN(m2.seq) FROM moves m2
                                                 WHERE m2.role = w.owner AND m2.seq > w.since)
)
SELECT object, object_kind, arg_max(owner, step) AS owner FROM walk GROUP BY object, object_kind
"""


@reads
def effective_privileges(access_log: DataFrame) -> DataFrame:
    """Privileges each created role can use on each created object: direct
    or inherited grants, final ownership (all four), or superuser status
    (all four on every object, not inherited)."""
    roles = created_roles(access_log)
    grants, objects = granted_spans(access_log, _privilege_rows(access_log), [])
    grants = grants.checkpoint()
    inherited = role_closure(access_log).join(grants.withColumnRenamed("role", "ancestor"), "ancestor") \
        .select(F.col("member").alias("role"), "privilege", "first", "last")
    all_four = F.explode(F.array(*[F.lit(p) for p in PRIVILEGES])).alias("privilege")
    owned = final_owners(access_log).join(objects, "object").select(
        F.col("owner").alias("role"), all_four, F.col("position").alias("first"), F.col("position").alias("last"))
    everything = objects.agg(F.min("position").alias("first"), F.max("position").alias("last"))
    superusers = roles.filter(F.col("is_superuser")).crossJoin(F.broadcast(everything)) \
        .select("role", all_four, "first", "last")
    held = grants.unionByName(inherited).unionByName(owned).unionByName(superusers) \
        .join(roles.select("role"), "role", "left_semi")
    return on_each_object(without_overlaps(held), objects).select("role", "object", "privilege")


EFFECTIVE_PRIVILEGES_SQL = f"""
WITH g AS ({CURRENT_GRANTS_SQL}),
c AS ({ROLE_CLOSURE_SQL}),
o AS ({REASSIGN_OWNERSHIP_SQL}),
roles AS (SELECT role, arg_min(COALESCE(is_superuser, FALSE), seq) AS su FROM access_log
          WHERE action = 'create_role' GROUP BY role),
p AS (SELECT UNNEST(['SELECT', 'INSERT', 'UPDATE', 'DELETE']) AS privilege),
held AS (
  SELECT role, object, privilege FROM g
  UNION SELECT c.member, g.object, g.privilege FROM c JOIN g ON g.role = c.ancestor
  UNION SELECT o.owner, o.object, p.privilege FROM o, p
  UNION SELECT r.role, o.object, p.privilege FROM roles r, o, p WHERE r.su)
SELECT DISTINCT h.role, h.object, h.privilege FROM held h
WHERE h.role IN (SELECT role FROM roles) AND h.object IN (SELECT object FROM o)
"""
