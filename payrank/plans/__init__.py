"""Batch jobs. Each chains operators and publishes its tables to an output directory."""
