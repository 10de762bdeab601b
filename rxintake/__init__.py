"""Validate, load and monitor pharmacy dispensing messages on Apache Spark."""

from rxintake.plans.ingest import MESSAGE_SOURCE, ingest, ingest_days
from rxintake.plans.options import LoadOptions
from rxintake.sources.xsd import XsdSet

__all__ = ["MESSAGE_SOURCE", "LoadOptions", "XsdSet", "ingest", "ingest_days"]
