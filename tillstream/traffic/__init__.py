"""Page view and visitor metrics: exact counts, bounded-memory estimates, spikes and forecasts."""
