"""Readers: ledger tables, the catalog folder, uploaded files and request bodies."""
