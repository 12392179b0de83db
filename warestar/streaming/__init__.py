"""Structured Streaming versions of the export load, the access audit and the monthly totals.

Each job takes a streaming DataFrame, an output folder and a checkpoint folder, and survives
a restart: the checkpoint records which input was processed, and outputs are either written
by Spark's exactly-once file sink or committed through an append-only log that readers use.
"""
