"""Structured Streaming versions of the counting, lookup and scoring jobs.

Every stream keeps its progress and state in a checkpoint folder, so a
stopped query started again with the same folders continues where it
stopped: each input row is counted or written exactly once.
"""
