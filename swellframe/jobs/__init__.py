"""Batch jobs that build, repair and update warehouse tables."""
