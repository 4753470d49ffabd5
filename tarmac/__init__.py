"""tarmac: Spark jobs for an airline flight-data warehouse.

The package cleans delivered flight rows, builds a star schema (airport, airline
and calendar dimensions around a flight fact), audits its keys, publishes a flat
reporting view and derives reports and map summaries from it. Every job is a
DataFrame-in, DataFrame-out function built from Spark's built-in expressions so
that Catalyst can prune, push down and pipeline it.
"""

__all__ = ["schemas"]
