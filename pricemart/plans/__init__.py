"""Batch jobs: which raw tables a result is made from, and where it is stored.

A job takes a session and the folder of raw tables and returns its result. One that stores tables
also takes ``warehouse_dir``; without it, it works in a new warehouse in the cluster's shared
checkpoint folder. ``sql/`` states the same results in plain SQL, which the tests compare them with.
"""
