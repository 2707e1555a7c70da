"""Data sources and sinks. Storage locations are handled only in these modules."""
