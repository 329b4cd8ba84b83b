"""Pipelines of named stages, either applied to a whole DataFrame or defined per row of a table."""
