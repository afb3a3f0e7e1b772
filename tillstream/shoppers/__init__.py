"""Shopper-level analytics: sessions, carts, retention and behavior models."""
