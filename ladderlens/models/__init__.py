"""Models trained on battle data."""
