"""dockledger: warehouse work-order fee ledgers on Spark.

Validates tables (or a stream) of work-order submissions and their fee lines
against customer and fee catalogs, gives accepted orders gapless sequential
work order ids, and appends one ledger row per fee line to a Parquet ledger
partitioned by append batch.  Also replays form draft sessions, stores
attachments, and imports and exports spreadsheet (xlsx) ledgers in bulk.
"""

__version__ = "0.1.0"
