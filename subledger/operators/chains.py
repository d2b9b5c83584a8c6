"""Runs of consecutive renewals, followed with pointer doubling.

Every term links to the invoice that renewed it (when that is another
invoice). Links form a forest: each invoice has at most one successor. A run
starts at every invoice that renews no other term and follows links to the
end. Instead of walking runs one step at a time (as many Spark jobs as the
longest run), each round composes every invoice's jump with its target's
jump, doubling the distance covered, so ``log2(longest run)`` joins suffice.
Each round is checkpointed to keep the plan small and the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions import MONEY_TOTAL
from subledger.session import checkpoint_root

CHAIN_COLUMNS = ("chain_start_invoice_id", "user_id", "terms", "chain_end_invoice_id",
                 "start_dt", "last_end_dt", "total_paid_usd")


def _cut(df: DataFrame, checkpoint: bool) -> DataFrame:
    if not checkpoint:
        return df
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _jumps(nodes: DataFrame, checkpoint: bool) -> tuple[DataFrame, bool]:
    """Double every node's jump until each reaches a node without a link.

    State per node: ``nxt`` (the node reached), ``open`` (whether ``nxt``
    still has a link), ``steps`` (links followed), ``paid`` (dollars of the
    nodes left behind, ``nxt`` excluded) and ``low`` (the smallest id seen,
    ``nxt`` included). Each round is one self-join on ``nxt``; the ``open``
    flag travels with the jump, so the completion test is a filter on the
    checkpointed state. Stops when no jump is open, or once a jump spans more
    links than there are nodes, which only paths caught in a loop can need.
    Returns the state and whether every path ended.
    """
    linked = F.col("link").isNotNull()
    first = nodes.select(
        "id",
        F.coalesce(F.col("link"), F.col("id")).alias("nxt"),
        F.when(linked, 1).otherwise(0).cast("bigint").alias("steps"),
        F.when(linked, F.col("amount")).otherwise(F.lit(0)).cast(MONEY_TOTAL).alias("paid"),
        (linked & F.col("priced")).alias("priced"),
        F.least(F.col("id"), F.coalesce(F.col("link"), F.col("id"))).alias("low"))
    has_link = nodes.select(F.col("id").alias("t_id"), linked.alias("open"))
    state = _cut(first.join(has_link, F.col("nxt") == F.col("t_id"), "left").select(
        "id", "nxt", F.coalesce(F.col("open"), F.lit(False)).alias("open"),
        "steps", "paid", "priced", "low"), checkpoint)
    total = nodes.count()
    reach = 1
    while state.filter(F.col("open")).limit(1).count() > 0:
        if reach > total:
            return state, False
        b = state.select(F.col("id").alias("b_id"), F.col("nxt").alias("b_nxt"),
                         F.col("open").alias("b_open"), F.col("steps").alias("b_steps"),
                         F.col("paid").alias("b_paid"),
                         F.col("priced").alias("b_priced"), F.col("low").alias("b_low"))
        # Finished paths stay as they are; only open ones meet their target's jump.
        longer = state.filter("open").join(b, F.col("nxt") == F.col("b_id"), "inner").select(
            "id", F.col("b_nxt").alias("nxt"), F.col("b_open").alias("open"),
            (F.col("steps") + F.col("b_steps")).alias("steps"),
            (F.col("paid") + F.col("b_paid")).cast(MONEY_TOTAL).alias("paid"),
            (F.col("priced") | F.col("b_priced")).alias("priced"),
            F.least(F.col("low"), F.col("b_low")).alias("low"))
        state = _cut(state.filter("NOT open").unionByName(longer), checkpoint)
        reach *= 2
    return state, True


def renewal_chains(matches: DataFrame, checkpoint: bool = True) -> DataFrame:
    """One row per run start: its user, length, last invoice, span and dollars.

    ``terms`` counts invoices on the path (start included), ``last_end_dt`` is
    the last invoice's end date and ``total_paid_usd`` sums ``amount_usd``
    along the path, unknown amounts as 0; it is NULL if all are unknown. Two runs
    may share a tail.

    A path that runs into a loop of links (possible only when some term ends
    before it starts) stops before revisiting an invoice: it covers its tail,
    then the whole loop once, and ends at the loop invoice that links back to
    where the path entered. Such paths are resolved by finding the loop
    invoices from the first doubling, then doubling again with loop invoices
    as ends to measure each tail.
    """
    nodes = _cut(matches.select(
        F.col("expiring_user_invoice_id").alias("id"), "user_id",
        F.col("expiring_invoice_dt").alias("start_dt"), "end_dt",
        F.coalesce("expiring_value", F.lit(0)).cast(MONEY_TOTAL).alias("amount"),
        F.col("expiring_value").isNotNull().alias("priced"),
        F.when(F.col("renewal_user_invoice_id") != F.col("expiring_user_invoice_id"),
               F.col("renewal_user_invoice_id")).alias("link")), checkpoint)
    linked = F.col("link").isNotNull()
    state, ended = _jumps(nodes, checkpoint)
    targets = nodes.filter(linked).select(F.col("link").alias("id")).distinct()
    starts = nodes.join(targets, "id", "left_anti").select(
        F.col("id").alias("chain_start_invoice_id"), "user_id", "start_dt")
    ends = nodes.select(F.col("id").alias("end_id"), F.col("end_dt").alias("end_end_dt"),
                        F.col("amount").alias("end_amount"), F.col("priced").alias("end_priced"))
    if ended:
        out = (starts.join(state, F.col("chain_start_invoice_id") == F.col("id"))
               .join(ends, F.col("nxt") == F.col("end_id")))
        return out.select(
            "chain_start_invoice_id", "user_id", (F.col("steps") + 1).alias("terms"),
            F.col("nxt").alias("chain_end_invoice_id"), "start_dt",
            F.col("end_end_dt").alias("last_end_dt"),
            F.when(F.col("priced") | F.col("end_priced"), F.col("paid") + F.col("end_amount"))
             .cast(MONEY_TOTAL).alias("total_paid_usd"))
    # Jumps still open after spanning more links than nodes sit on loops; the
    # node each reaches is a loop node, and a loop node's smallest id seen
    # over that span names its loop.
    on_loop = (state.filter(F.col("open")).select(F.col("nxt").alias("id"))
               .distinct().join(state.select("id", F.col("low").alias("loop_id")), "id"))
    on_loop = _cut(on_loop.join(nodes.select("id", "amount", "priced", "link", "end_dt"), "id"),
                   checkpoint)
    loops = on_loop.groupBy("loop_id").agg(
        F.count(F.lit(1)).alias("loop_terms"),
        F.sum("amount").cast(MONEY_TOTAL).alias("loop_paid"),
        F.bool_or("priced").alias("loop_priced"))
    entry_info = (on_loop.select(F.col("link").alias("entry_id"), F.col("id").alias("loop_end"),
                                 F.col("end_dt").alias("loop_end_dt"), "loop_id")
                  .join(loops, "loop_id"))
    cut_nodes = nodes.join(on_loop.select("id", F.lit(True).alias("looped")), "id", "left") \
        .withColumn("link", F.when(F.col("looped").isNull(), F.col("link"))).drop("looped")
    tails, _ = _jumps(cut_nodes, checkpoint)
    out = (starts.join(tails, F.col("chain_start_invoice_id") == F.col("id"))
           .join(ends, F.col("nxt") == F.col("end_id"))
           .join(entry_info, F.col("nxt") == F.col("entry_id"), "left"))
    in_loop = F.col("loop_end").isNotNull()
    return out.select(
        "chain_start_invoice_id", "user_id",
        F.when(in_loop, F.col("steps") + F.col("loop_terms")).otherwise(F.col("steps") + 1)
         .alias("terms"),
        F.when(in_loop, F.col("loop_end")).otherwise(F.col("nxt")).alias("chain_end_invoice_id"),
        "start_dt",
        F.when(in_loop, F.col("loop_end_dt")).otherwise(F.col("end_end_dt")).alias("last_end_dt"),
        F.when(in_loop & (F.col("priced") | F.col("loop_priced")), F.col("paid") + F.col("loop_paid"))
         .when(~in_loop & (F.col("priced") | F.col("end_priced")), F.col("paid") + F.col("end_amount"))
         .cast(MONEY_TOTAL)
         .alias("total_paid_usd"))


SUBSCRIPTION_RENEWAL_CHAINS_SQL = """
WITH RECURSIVE m AS ({renewal_matches_sql}),
nodes AS (
  SELECT expiring_user_invoice_id AS id, user_id, expiring_invoice_dt AS start_dt, end_dt,
         coalesce(expiring_value, 0) AS amount, expiring_value IS NOT NULL AS priced,
         CASE WHEN renewal_user_invoice_id <> expiring_user_invoice_id
              THEN renewal_user_invoice_id END AS link
  FROM m
),
starts AS (
  SELECT * FROM nodes WHERE id NOT IN (SELECT link FROM nodes WHERE link IS NOT NULL)
),
walk(start_id, node, terms, paid, priced) AS (
  SELECT id, id, 1, CAST(amount AS DECIMAL(28,2)), priced FROM starts
  UNION ALL
  SELECT w.start_id, n.link, w.terms + 1, CAST(w.paid + t.amount AS DECIMAL(28,2)),
         w.priced OR t.priced
  FROM walk w JOIN nodes n ON n.id = w.node JOIN nodes t ON t.id = n.link
  WHERE n.link IS NOT NULL
),
last_step AS (
  SELECT start_id, node, terms, CASE WHEN priced THEN paid END AS paid,
         row_number() OVER (PARTITION BY start_id ORDER BY terms DESC) AS rk
  FROM walk
)
SELECT s.id AS chain_start_invoice_id, s.user_id, CAST(l.terms AS BIGINT) AS terms,
       l.node AS chain_end_invoice_id, s.start_dt, e.end_dt AS last_end_dt,
       CAST(l.paid AS DECIMAL(28,2)) AS total_paid_usd
FROM starts s JOIN last_step l ON l.start_id = s.id AND l.rk = 1
JOIN nodes e ON e.id = l.node
"""
