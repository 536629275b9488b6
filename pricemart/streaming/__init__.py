"""Streaming jobs. Each ingests a raw table's files as they arrive and incrementally updates a table.

Checkpoints and state are stored in the warehouse. Rerunning a job with the same ``warehouse_dir``
resumes after the last committed batch, and replaying a batch after a restart is idempotent.
"""
