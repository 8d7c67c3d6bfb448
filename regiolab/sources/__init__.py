"""Readers and writers for the workload's raw inputs and stored tables."""
