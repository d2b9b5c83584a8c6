"""Default run parameters of the jobs.

Each job resolves its evaluation date once and passes it to every operator,
so a run that crosses midnight still reads one date throughout.
"""

from __future__ import annotations

import datetime as dt

# The extracts are a snapshot taken at the end of 2025-12-31; evaluating as of
# that day reads them the way the nightly build did.
DEFAULT_AS_OF = dt.date(2025, 12, 31)

# Promo analysis defaults: the promotion sold a year for $75. With no coupon
# given, the jobs analyse the coupon with the most distinct redeemers.
DEFAULT_PROMO_PRICE = 75
DEFAULT_LEAD_DAYS = 45

DEFAULT_LOOKBACK_MONTHS = 6
DEFAULT_HORIZON_MONTHS = 12
