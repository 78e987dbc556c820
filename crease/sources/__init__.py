"""Readers for delivery tables, CSV exports and topics."""
