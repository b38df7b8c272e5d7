"""Streaming jobs: the index, hourly word counts and the current-revision index, kept exact
under late, repeated and out-of-order arrivals and across restarts."""
