"""Named queries over a directory of input tables: the leaderboard and its intermediate steps."""
