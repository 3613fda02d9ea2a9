"""Storage layer for output tables, report bundles, the run log and scratch tables."""
