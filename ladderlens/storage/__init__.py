"""Storage for intermediate and incrementally maintained tables."""
