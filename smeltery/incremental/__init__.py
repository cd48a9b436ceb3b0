"""Merge incremental deliveries into stored tables without a full reload.

Each merge commits all its tables atomically, so an interrupted run is safe to retry.
"""
