"""Readers for ledger tables, uploaded workbooks, bulletins and CSV exports, and the sinks that write results."""
