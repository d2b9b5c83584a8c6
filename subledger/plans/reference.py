"""Rendering the reference SQL kept beside each operator.

The SQL constants state, in DuckDB's dialect, what a query returns at its
default parameters; tests run them over the same extracts and compare.
"""

from __future__ import annotations

from subledger.operators import promotions as promo
from subledger.operators import renewals as rn
from subledger.operators import subscribers as subs
from subledger.plans.params import (
    DEFAULT_AS_OF,
    DEFAULT_LEAD_DAYS,
    DEFAULT_PROMO_PRICE,
)


def _most_redeemed_coupon_sql() -> str:
    return ("(SELECT coupon_id FROM (" + promo.COUPON_FACTS_SQL + ") "
            "GROUP BY coupon_id ORDER BY count(*) DESC, coupon_id LIMIT 1)")


def default_sql_params() -> dict[str, str]:
    """SQL literals for the default parameters of the registered queries."""
    return {
        "as_of": f"DATE '{DEFAULT_AS_OF.isoformat()}'",
        "coupon_id": _most_redeemed_coupon_sql(),
        "promo_price": str(DEFAULT_PROMO_PRICE),
        "override_filter": "",
        "lead_days": str(DEFAULT_LEAD_DAYS),
        "k": "10",
        "start_date": "DATE '2025-01-01'",
        "first_month": "DATE '2025-01-01'",
        "last_month": "DATE '2025-12-01'",
        "end_date": "DATE '2025-12-31'",
        "valid_invoices_sql": rn.VALID_INVOICES_SQL,
        "renewal_matches_sql": rn.RENEWAL_MATCHES_SQL,
        "renewal_facts_sql": rn.RENEWAL_FACTS_SQL,
        "latest_profile_sql": subs.LATEST_PROFILE_PER_USER_SQL,
        "table": "subscription_events",
        "column": "id",
    }


def render_sql(template: str, **params: str) -> str:
    """Fill ``{name}`` placeholders, including those inside inserted SQL."""
    values = {**default_sql_params(), **params}
    text = template
    for _ in range(5):
        new = text.format(**values)
        if new == text:
            break
        text = new
    return text
