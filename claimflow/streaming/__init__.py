"""Structured Streaming versions of the claim quality counts and event extraction.

Files of a release may arrive over time, in any order and batching. The
streaming jobs keep their progress and state in a checkpoint folder, so a
restart resumes from the saved position without losing or repeating rows.
"""
