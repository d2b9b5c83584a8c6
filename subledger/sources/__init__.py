"""Source extracts: declared schemas, readers and staged views."""

from subledger.sources.readers import Sources, as_sources, conform, read_source, source_path
from subledger.sources.schemas import SOURCE_KEYS, SOURCE_SCHEMAS
from subledger.sources.staging import (
    register_staged_views,
    stage_churned_subscriptions,
    stage_coupons,
    stage_subscription_events,
    stage_subscription_stats,
    stage_user_invoices,
)

__all__ = [
    "SOURCE_KEYS", "SOURCE_SCHEMAS", "Sources", "as_sources", "conform", "read_source", "source_path",
    "register_staged_views", "stage_churned_subscriptions", "stage_coupons",
    "stage_subscription_events", "stage_subscription_stats", "stage_user_invoices",
]
