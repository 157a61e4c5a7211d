"""Card, deck, player and clan analytics over the cleaned battle data."""
