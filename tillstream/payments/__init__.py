"""Reconciliation of shop payments against payment provider receipts."""
