"""Stablecoin flow and risk analytics on Spark.

The package turns raw Ethereum token-transfer, log and block tables into
standardized, labeled and classified transfers with daily flows; decodes
price-oracle, exchange-swap and blacklist events; builds validity timelines
and point-in-time USD valuations; and attaches peg-deviation, sanctions and
freeze features to every transfer.  Every job is a chain of DataFrame
operations, so Catalyst plans the scans, joins and shuffles.
"""

__all__ = ["config"]
