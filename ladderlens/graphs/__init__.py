"""Graph jobs on the player and deck graphs derived from battles."""
