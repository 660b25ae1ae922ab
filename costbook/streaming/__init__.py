"""Structured Streaming forms of the trade and quote loads.

Both read landed files as a stream and merge every micro-batch into a
versioned stored table with ``foreachBatch``. The stream's checkpoint and the
stored versions live in the same shared folder, and each micro-batch writes
the version numbered after its batch id, so a restart after a stop resumes
from the last committed batch and a replayed batch rewrites the same version.
"""
