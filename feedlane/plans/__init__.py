"""Runnable jobs: each function takes a session and the folder holding the input
tables, runs one report or pipeline end to end and returns its result DataFrame."""
