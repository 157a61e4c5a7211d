"""Deck, card and player analytics over the battle logs of a two-player card game, built on PySpark."""

from ladderlens.operators.dedup import clean_sightings
from ladderlens.operators.leaderboard import build_leaderboard
from ladderlens.plans.dataset import Dataset
from ladderlens.session import build_session
from ladderlens.settings import SEASON, Settings

__all__ = [
    "SEASON",
    "Dataset",
    "Settings",
    "build_leaderboard",
    "build_session",
    "clean_sightings",
]
