"""Thresholds for battle eligibility and leaderboard ranking."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

DECK_SIZE = 8


@dataclass(frozen=True)
class Settings:
    """Parameters for cleaning, eligibility and ranking.

    Attributes:
        as_of: Reference time for the lookback window. Later battles are also included.
        weeks: Length of the lookback window in weeks.
        collection_start: Battles at or before this time are excluded, regardless of the lookback window.
        near_gap_seconds: A record within this many seconds after another record of the same match is a duplicate.
        max_strength_gap: Maximum difference in mean card level for a battle to count as balanced.
        min_best_league: Minimum league that both players must have reached.
        winner_is_index: Interpret ``winner`` as the winner's index instead of a "first player won" flag.
        sizes: Subset sizes to rank.
        min_count: Minimum number of appearances for a deck or subset to be ranked.
        min_players: Minimum number of distinct players for a deck or subset to be ranked.
        player_cap: Upper bound on reported player counts. ``None`` gives exact counts at a higher cost.
        top_n: Maximum number of entries per subset size.
    """

    as_of: datetime = field(default_factory=lambda: datetime.now(UTC))
    weeks: int = 9
    collection_start: datetime = datetime(2024, 9, 26, 9, tzinfo=UTC)
    near_gap_seconds: int = 10
    max_strength_gap: float = 0.75
    min_best_league: int = 6
    winner_is_index: bool = False
    sizes: tuple[int, ...] = (4, 6, 7, 8)
    min_count: int = 80
    min_players: int = 10
    player_cap: int | None = 11
    top_n: int = 100_000

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None or self.collection_start.tzinfo is None:
            raise ValueError("as_of and collection_start need a time zone")
        if not self.sizes or len(set(self.sizes)) < len(self.sizes):
            raise ValueError("sizes must be distinct, and there must be at least one")
        if not all(1 <= size <= DECK_SIZE for size in self.sizes):
            raise ValueError(f"sizes must be from 1 to {DECK_SIZE}")
        if min(self.weeks, self.min_count, self.min_players, self.top_n) < 1:
            raise ValueError("weeks, min_count, min_players and top_n must be positive")
        if self.near_gap_seconds < 0:
            raise ValueError("near_gap_seconds must not be negative")
        if self.player_cap is not None and self.player_cap < self.min_players:
            raise ValueError("player_cap must not be below min_players")

    @property
    def horizon_start(self) -> datetime:
        """Start of the lookback window, ``weeks`` weeks before ``as_of``."""
        return self.as_of.astimezone(UTC) - timedelta(weeks=self.weeks)

    @property
    def cutoff(self) -> datetime:
        """Exclusive lower bound on battle timestamps, in UTC."""
        return max(self.horizon_start, self.collection_start.astimezone(UTC))


# Named queries are pinned to the autumn 2024 season so their results do not depend on the current time.
SEASON = Settings(as_of=datetime(2024, 12, 2, tzinfo=UTC))

# Train/test split: models are trained on earlier battles and evaluated on the season's last two weeks.
LAST_TWO_WEEKS_START = datetime(2024, 11, 18, tzinfo=UTC)
