"""Jobs that publish or maintain stored tables. Each is safe to rerun after an interruption."""
