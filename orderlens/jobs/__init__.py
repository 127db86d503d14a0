"""Multi-output jobs: the layered lake, reports, exports and the main batch job.

Each job writes under a base folder given by the caller, replaces earlier
outputs (so a rerun after a failure leaves the outputs of one clean run)
and returns a result read back from what it wrote.
"""
