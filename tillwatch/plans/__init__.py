"""Idempotent multi-step batch jobs that persist their results."""
