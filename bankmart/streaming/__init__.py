"""Structured Streaming jobs that read extracts from landing folders.

Transactions can arrive months late and must not be dropped, so no job sets a watermark. Results
are independent of arrival order and batch boundaries, and every job resumes from its checkpoint.
State is kept in tables rather than on executors, and each micro-batch reads only the month
partitions or key range that it affects.
"""
