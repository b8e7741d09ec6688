"""Readers and writers for the pitch feed, the player register, observed totals and forecasts."""
