"""Batch analytics for taxi-trip landing files on Spark.

Raw CSV trips become a bronze table (text plus lineage), a silver table
(typed, filtered, deduplicated, enriched) and a star schema, with reports,
reconciliations and data-quality audits over each layer.
"""

__version__ = "0.1.0"
