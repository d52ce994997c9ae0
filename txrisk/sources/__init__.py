"""Readers for ledgers, CSV exports, request bodies, access logs and the contract."""
