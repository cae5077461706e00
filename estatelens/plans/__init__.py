"""Runnable jobs: each reads a data folder and returns the result of one job."""
