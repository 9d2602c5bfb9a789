"""pagetide: incremental ingestion of paged REST APIs on Spark.

Landed API responses become relational tables: pages are validated and
exploded into records, records are deduplicated by primary key and merged
into destination tables, nested objects are flattened and arrays become
child tables, and a saved cursor limits each run to what changed.  Every
step is a DataFrame transformation that Spark plans and distributes.
"""

__all__ = ["session", "workspace"]
