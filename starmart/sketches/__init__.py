"""Approximate queries that use bounded-size sketches where an exact result would need a shuffle or a sort."""
