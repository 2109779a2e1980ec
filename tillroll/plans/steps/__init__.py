"""Individual steps of the larger jobs, each runnable standalone on the full tables.

Each step computes a single result and serves as a usage example for the operators it calls.
"""
