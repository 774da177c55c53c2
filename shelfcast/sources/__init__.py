"""Readers and writers for input tables, snapshots, CSV reports and incrementally updated tables."""
