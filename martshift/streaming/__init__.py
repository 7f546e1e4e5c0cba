"""Structured Streaming jobs that incrementally update stored tables, each converging to its batch counterpart.

Events may be redelivered or arbitrarily late, so there are no watermarks: state is kept in RocksDB for the whole run up
to the cutoff. Each job stores its checkpoint and tables in one folder and resumes from there on restart.
"""
