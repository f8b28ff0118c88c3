"""Readers for landed snapshot feeds.

``landed`` reads feeds that were landed as tables (one row per data row of a
file plus a file manifest); ``files`` reads the same feeds straight from landing
folders of CSV files. Both return the same bronze columns.
"""
