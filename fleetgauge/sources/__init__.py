"""Readers and writers for input tables, CSV reports, document stores and incrementally updated tables."""
