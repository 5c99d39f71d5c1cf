"""Structured Streaming jobs that update tables as data arrives.

Each ``start_*`` function returns a running query. Given a trigger interval (such as ``"1 minute"``), it runs until
stopped; otherwise it processes the available data and terminates. When restarted on the same workspace, it resumes from
its checkpoint without losing or duplicating rows. No watermark is set, because late records must never be dropped.
"""
