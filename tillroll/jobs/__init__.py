"""Idempotent batch jobs that write tables. Each can be retried without double counting."""
