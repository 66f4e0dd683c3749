"""Readers for raw logs, ASN tables, daily summaries and reputation feeds, and the report writers."""
