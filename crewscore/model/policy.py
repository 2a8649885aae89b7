"""Business rule configuration: targets, scoring, overdue tracking and report styling."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta

INDICATORS = (
    "inspection",
    "hazard",
    "tbc",
    "oak",
    "observation",
    "coaching",
    "post_event",
    "real_time",
)

# Normalized (trimmed, uppercase) labels that map a record to an indicator or status.
SOURCE_LABELS = {"inspection": ("INSPEKSI",), "hazard": ("HAZARD",)}
TOOL_MODE_LABELS = {
    "post_event": ("POST EVENT",),
    "real_time": ("REAL TIME", "REALTIME"),
}
OPEN_STATUSES = ("OPEN", "SUBMITTED")
PROGRESS = "PROGRESS"
OVERDUE = "OVERDUE"
CLOSED = "CLOSED"


@dataclass(frozen=True)
class Quota:
    """A weekly target: a fixed amount plus an amount per day present."""

    weekly: int = 0
    daily: int = 0


# Targets for layers 1 to 4. The tbc target is always inspection plus hazard.
STANDARD_QUOTAS = {
    "inspection": (Quota(weekly=1), Quota(weekly=1), Quota(weekly=1), Quota(weekly=1)),
    "hazard": (Quota(weekly=1), Quota(weekly=1), Quota(weekly=1), Quota(weekly=1)),
    "oak": (Quota(daily=3), Quota(daily=2), Quota(daily=1), Quota(daily=1)),
    "observation": (Quota(daily=1), Quota(weekly=3), Quota(weekly=2), Quota(weekly=2)),
    "coaching": (Quota(weekly=3), Quota(weekly=3), Quota(weekly=3), Quota(weekly=3)),
    "post_event": (Quota(weekly=0), Quota(weekly=7), Quota(weekly=3), Quota(weekly=1)),
    "real_time": (Quota(daily=3), Quota(weekly=7), Quota(weekly=3), Quota(weekly=1)),
}


@dataclass(frozen=True)
class CohortRule:
    """Assigns a layer to the special cohort in departments whose uppercase name contains ``department_word``."""

    layer: int
    department_word: str
    allow_listed_only: bool = False


@dataclass(frozen=True, eq=False)
class Policy:
    """Target and scoring configuration.

    Layers 1 through ``top_layer`` are scored. People present for ``exempt_days`` days or fewer have no
    targets. The special ``cohort`` has a target of one finding per day present, split between inspections
    and hazards in proportion to each person's own reports, or by ``default_split`` if they have none.
    Scores are capped at ``cap``. The total is the mean score of the ``in_total`` indicators that have a target.
    """

    quotas: Mapping[str, tuple[Quota, ...]] = field(
        default_factory=lambda: dict(STANDARD_QUOTAS)
    )
    exempt_days: int = 4
    cohort: tuple[CohortRule, ...] = (
        CohortRule(1, "OPERATION"),
        CohortRule(3, "HSE", allow_listed_only=True),
    )
    default_split: tuple[int, int] = (3, 4)
    cap: int = 100
    in_total: tuple[str, ...] = (
        "inspection",
        "hazard",
        "oak",
        "observation",
        "coaching",
    )

    def __post_init__(self) -> None:
        if set(self.quotas) != set(STANDARD_QUOTAS):
            raise ValueError(
                f"quotas must be given for exactly: {', '.join(STANDARD_QUOTAS)}"
            )
        if len({len(layer_quotas) for layer_quotas in self.quotas.values()}) != 1:
            raise ValueError(
                "every indicator needs a quota for the same number of layers"
            )
        if not self.in_total or not set(self.in_total) <= set(INDICATORS):
            raise ValueError(
                f"in_total must name one or more of: {', '.join(INDICATORS)}"
            )
        if min(self.default_split) < 0 or sum(self.default_split) == 0:
            raise ValueError(
                "default_split must be two non-negative shares, not both zero"
            )

    @property
    def top_layer(self) -> int:
        return len(self.quotas["inspection"])

    def with_quota(self, indicator: str, quota: Quota) -> "Policy":
        """Return a copy with ``quota`` applied to every layer for ``indicator``."""
        return replace(
            self, quotas={**self.quotas, indicator: (quota,) * self.top_layer}
        )


@dataclass(frozen=True)
class OverdueRule:
    """The company whose corrective actions are tracked, and the lookahead window for due dates."""

    company: str
    horizon: timedelta = timedelta(days=20)


@dataclass(frozen=True)
class ScoreBands:
    """Traffic-light thresholds for scores, and their colours."""

    green_from: int = 100
    amber_from: int = 75
    green: str = "#4CAF50"
    amber: str = "#FFC107"
    red: str = "#F44336"


@dataclass(frozen=True)
class ReportStyle:
    """Naming and display settings for department reports. A ``row_limit`` of 0 means no limit."""

    prefix: str = "SCORECARD"
    row_limit: int = 30
    bands: ScoreBands = ScoreBands()


DEFAULT_POLICY = Policy()
DEFAULT_BANDS = ScoreBands()
DEFAULT_STYLE = ReportStyle()
