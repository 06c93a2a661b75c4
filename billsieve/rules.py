"""Business rules and constants for the reconciliation."""

from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, timedelta
from enum import StrEnum

INVOICE_GLOB = "810_*.txt"
MONTH_END_FLAG = "Y"


class Label(StrEnum):
    """Discrepancy labels used by accounts payable, in order of precedence."""

    NOT_FOUND = "NOT FOUND ON ETAIL"
    CANCELLED = "CANCELLED WITH INVOICE"
    DUPLICATE = "DUPLICATE PO NUMBER"
    SHORTAGE = "PARTIAL FULFILLED - SHORTAGE"
    OVERAGE = "PARTIAL FULFILLED - OVERAGE"
    PRICE_DIFFERENCE = "PRICE DIFFERENCE"
    NEGATIVE_REMAINING = "NEGATIVE REMAINING"
    DELETED_SKU = "DELETED SKU ON ETAIL"


@dataclass(frozen=True)
class Rules:
    """Reconciliation thresholds, plus the codes and sentinel values used in the invoice and receipt tables."""

    price_tolerance: float = 0.03
    lookback_days: int = 5
    grace_days: int = 1
    invoice_type: str = "DI"
    credit_type: str = "CR"
    uncoded_sku: str = "0"
    deleted_sku: str = "Deleted"
    cancelled_status: str = "Cancelled"
    excluded_order: str = "christmas"

    def folded(self) -> "Rules":
        """Return a copy with codes upper-cased and stripped of trailing spaces, to match normalized keys."""
        codes = {
            name: value for name, value in vars(self).items() if isinstance(value, str)
        }
        return replace(
            self, **{name: code.rstrip(" ").upper() for name, code in codes.items()}
        )

    def daily_start(self, as_of: date) -> date:
        """Return the earliest invoice date in the daily lookback window."""
        return as_of - timedelta(days=self.lookback_days)


DEFAULT_RULES = Rules()


def month_end_start(as_of: date) -> date:
    """Return the start of the month-end window: the first day of the month before `as_of`."""
    return (as_of.replace(day=1) - timedelta(days=1)).replace(day=1)


def today() -> date:
    """Return the current UTC date, the default `as_of` for every job."""
    return datetime.now(UTC).date()
