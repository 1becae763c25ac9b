"""Settings shared by every job.

One frozen :class:`PlanConfig` carries the clock, the lookback, the access
filters, the score weights and the wave thresholds. Its defaults are the
planner's documented constants, so ``PlanConfig()`` reproduces the standard
plan and every field can be overridden for a what-if run.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime
from decimal import Decimal

# Default clock for trailing windows: the first instant after the logged period.
DEFAULT_AS_OF = datetime(2026, 1, 1, 0, 0, 0)

# Access-log object domains that count as reads of a table or view (exact case).
READ_DOMAINS = ("Table", "View", "Materialized View")

# Logins dropped by exact name. The warehouse platform's own internal login is
# platform specific; add it through ``PlanConfig.excluded_users``.
SERVICE_USERS = ("SYSTEM",)

# LIKE patterns for service logins; ``_`` is the single-character wildcard.
SERVICE_USER_PATTERNS = ("%_SERVICE", "SYS_%")

# The three labels the impact and risk classifiers may answer.
LEVELS = ("HIGH", "MEDIUM", "LOW")

# Wave names, in migration order.
WAVE_1, WAVE_2, WAVE_3, DEPRECATE = "Wave 1", "Wave 2", "Wave 3", "DEPRECATE"
WAVE_ORDER = (WAVE_1, WAVE_2, WAVE_3, DEPRECATE)


@dataclass(frozen=True)
class ScoreWeights:
    """Weights of the criticality score (exact decimals)."""

    queries: Decimal = Decimal("0.4")
    users: Decimal = Decimal("15")
    dependents: Decimal = Decimal("20")
    error_penalty: Decimal = Decimal("10")
    error_threshold: Decimal = Decimal("0.05")


@dataclass(frozen=True)
class WaveRules:
    """Thresholds of the ordered wave rules; all comparisons are strict."""

    idle_days: int = 90
    heavy_queries: int = 100
    max_wave1_dependents: int = 3
    light_queries: int = 20


@dataclass(frozen=True)
class PlanConfig:
    """Everything a planning run depends on.

    ``as_of`` is the one clock reading used for the window, the idle days and
    the scoring time, so a past date can be replayed exactly.
    """

    as_of: datetime = DEFAULT_AS_OF
    days: int = 90
    read_domains: tuple[str, ...] = READ_DOMAINS
    excluded_users: tuple[str, ...] = SERVICE_USERS
    excluded_user_patterns: tuple[str, ...] = SERVICE_USER_PATTERNS
    databases: tuple[str, ...] | None = None
    excluded_schemas: tuple[str, ...] | None = None
    weights: ScoreWeights = field(default_factory=ScoreWeights)
    waves: WaveRules = field(default_factory=WaveRules)
    max_list_chars: int | None = None

    def with_(self, **changes) -> "PlanConfig":
        """Copy with some fields changed."""
        return replace(self, **changes)


@dataclass(frozen=True)
class Target:
    """Where published snapshots live: a root folder plus database and schema names."""

    root: str
    database: str = "MIGRATION_PLANNING"
    schema: str = "ANALYTICS"

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{self.database}/{self.schema}/{table}"

    @property
    def namespace(self) -> str:
        return f"{self.database}_{self.schema}".lower()
