"""feedlane: a PySpark engine for social-post ingest.

It decodes raw feed messages, filters them by tracked phrases, place and
bounding box, publishes and consumes keyed topic records, archives
micro-batches as text, keeps a keyed post table current with replay-safe
upserts, and answers SQL, deduplication and monitoring queries over the
results.  Everything is expressed with DataFrames, Spark SQL and Structured
Streaming so that Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
