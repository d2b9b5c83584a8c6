"""Renewal runs against a brute-force walk, including loops of links.

The invoices here are made up for the test; loops need terms that end before
they start, which real extracts may still deliver.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from subledger.operators.chains import renewal_chains

SCHEMA = ("expiring_user_invoice_id bigint, user_id bigint, expiring_invoice_dt date, "
          "end_dt date, expiring_value decimal(18,2), renewal_user_invoice_id bigint")


def _rows(links: dict[int, int | None]):
    day = dt.date(2024, 1, 1)
    return [(i, i // 100, day + dt.timedelta(days=i), day + dt.timedelta(days=2 * i),
             Decimal(i) / 4, nxt) for i, nxt in links.items()]


def _walk(links: dict[int, int | None]):
    targets = {n for i, n in links.items() if n is not None and n != i}
    out = {}
    for s in links:
        if s in targets:
            continue
        path, seen, node = [s], {s}, s
        while True:
            nxt = links[node]
            if nxt is None or nxt == node or nxt in seen:
                break
            path.append(nxt)
            seen.add(nxt)
            node = nxt
        out[s] = (len(path), path[-1], sum(Decimal(i) / 4 for i in path))
    return out


def _check(spark, links):
    df = spark.createDataFrame(_rows(links), SCHEMA)
    got = {r.chain_start_invoice_id: (r.terms, r.chain_end_invoice_id, r.total_paid_usd)
           for r in renewal_chains(df).collect()}
    assert got == _walk(links)


def test_runs_without_loops(spark):
    _check(spark, {1: 2, 2: 3, 3: None, 4: 3, 5: 5, 6: None, 7: 8, 8: 9, 9: 10, 10: 11,
                   11: 12, 12: 13, 13: None})


def test_runs_into_loops(spark):
    # 11 and 12 link to each other; 10 enters at 11, 20 at 11, 21 at 12.
    # 30 -> 31 -> 32 -> 33 -> 31 is a loop of three entered at 31.
    _check(spark, {10: 11, 11: 12, 12: 11, 20: 11, 21: 12, 30: 31, 31: 32, 32: 33, 33: 31,
                   40: 41, 41: None})
