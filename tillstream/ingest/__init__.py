"""Ingestion of raw feeds, logs and topics into typed tables, plus publishing and audits."""
