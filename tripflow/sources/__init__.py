"""Readers and writers: tables, versioned stores, ledger text, trip CSV and topics."""
