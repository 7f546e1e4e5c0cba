"""One function per named query, each taking a SparkSession and a feed folder.

These are convenience wrappers. To combine queries, override the cutoff or rules, or set the output location, use the
underlying plans and jobs directly.
"""
