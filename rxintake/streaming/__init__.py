"""Structured Streaming jobs.

Each ``start_*`` function stores its checkpoint in its output directory and returns the running
query. By default, a query processes all available data and stops. Pass a trigger interval as
``every``, such as ``"1 minute"``, to keep it running. Restart with the same directory to resume.
"""
