"""Reusable DataFrame transformations for long-format tables.

Window functions and arrays over an asset's history are used only after deduplicating to one row
per date, with partial aggregation before the shuffle. The size of each history is then bounded
by the number of dates, regardless of how many raw rows the asset had.
"""
