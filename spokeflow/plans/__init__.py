"""Batch jobs that read from and write to a warehouse. Each is safe to rerun after an interruption at any point."""
