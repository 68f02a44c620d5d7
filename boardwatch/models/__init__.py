"""Models that predict the outcome of a game."""
