"""Readers and writers for CSV exports, stored tables, result files and scratch space."""
