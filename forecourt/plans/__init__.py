"""Batch jobs that build and refresh the lake. Each is safe to rerun after an interruption."""
