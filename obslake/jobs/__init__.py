"""Batch jobs that write to the lake. Each is idempotent and safe to rerun after an interruption at any point."""
