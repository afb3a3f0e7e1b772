"""App marketing analytics: channel activity, conversion funnels and install attribution."""
