"""Generic DataFrame utilities with no application-specific logic."""
