"""Readers for the event logs and writers for result tables."""
