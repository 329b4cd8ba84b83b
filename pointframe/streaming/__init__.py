"""Structured Streaming jobs for incoming files, scans, poses and edits.

Each is a ``StreamJob`` that can run indefinitely, with a ``stream_...`` function that processes all available
data and returns the result. Reusing the same ``out_dir`` resumes from the checkpoint.
"""
