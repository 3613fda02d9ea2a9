"""Idempotent batch jobs. Each reads a panel or delivered files and writes to a warehouse."""
