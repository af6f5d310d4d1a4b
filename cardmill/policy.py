"""Business thresholds and status constants shared by every job."""

from dataclasses import dataclass

COMPLETED = "completed"
FAILED = "failed"
PENDING = "pending"

# Monetary totals that differ by at most half a cent are treated as equal.
MONEY_TOLERANCE = 0.005


@dataclass(frozen=True)
class Policy:
    """The bank's fraud, VIP and blocking rules. All threshold comparisons are strict inequalities."""

    amount_threshold: float = 15_000
    vip_balance: float = 50_000
    vip_volume: float = 100_000
    vip_frequency: int = 50
    lookback_days: int = 90
    very_high_balance: float = 500_000_000
    blocked_statuses: tuple[str, ...] = ("blocked", "inactive", "expired")


DEFAULT_POLICY = Policy()
