"""Batch jobs that build the warehouse: source to raw, raw to trusted, and trusted to the published star schema."""
