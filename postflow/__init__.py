"""Event-time analytics over a stream of social-media posts, built on Spark.

Raw JSON posts (from Kafka, landed Kafka records, JSON-lines landing folders or a typed
archive) are flattened into one post table; sliding-window reports, author and mention
analytics and ingest-quality checks are DataFrame transformations over it, so the same code
serves a stored table and a live stream.
"""
