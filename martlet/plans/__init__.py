"""Runnable jobs: each takes a session and the folder of raw tables and returns
its result as a DataFrame (reports) or writes marts and returns what it wrote."""
