"""The pipelines: pure functions from input DataFrames to one result DataFrame; they trigger no action."""
