"""Player features and playing-time forecasts from a pitch-by-pitch baseball feed, on Spark."""
