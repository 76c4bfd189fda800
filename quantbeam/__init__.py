"""quantbeam: equity-market lakehouse jobs on Apache Spark.

Raw landing tables (daily price files, statement files, company profiles,
earnings-call transcripts, an ingestion queue, a ticker list and a sentiment
lexicon) are ingested into a raw layer, deduplicated and checked into a
cleaned layer, and published as a star schema with analytics tables and
views.  Every operator is a function from DataFrames to DataFrames; I/O sits
at the edges in ``quantbeam.sources`` and ``quantbeam.plans``.
"""

__version__ = "0.1.0"
