"""Batch jobs that load, update and report from a store."""
