"""Keeping result tables current as new rows arrive: incremental merges, appends and streams."""
