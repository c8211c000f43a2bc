"""Structured Streaming jobs over the enrollment change feed.

Each job reads change files from a folder as they land, keeps its progress
and operator state in a checkpoint folder, and writes its results so that a
restart resumes where it stopped without losing or double counting changes.
"""
