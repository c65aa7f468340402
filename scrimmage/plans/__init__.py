"""Batch jobs. Each takes a session and the folder of raw tables, and returns its result.

A job that stores tables also takes ``output_dir``; without it they go to a new folder in the workspace.
The ``sql`` folder states the same results in plain SQL, and the tests hold the jobs to it.
"""
