"""logmend: reassemble tagged, half-delivered log entities into clean tables
with Spark, in batch or as a stream, plus the event-time and reconciliation
jobs that go with them."""

__version__ = "0.1.0"
