"""Structured Streaming jobs that update tables as order lines arrive.

Lines can arrive months late and must still be counted, so no job uses a watermark. Each job stores its checkpoint
and tables in one folder, and can be restarted from that folder without losing or duplicating data.
"""
