"""ledgerlens: PySpark analytics over blockchain token-transfer logs.

The library is a set of ``DataFrame -> DataFrame`` operators that compose with
``DataFrame.transform``. They cover loading and parsing the transfer export,
slicing it by date, chain or address, summaries of senders, receivers and
hours, twelve behavioural features per address, the weighted trust score and
tier built on them, and the ranking report with its related transfers.

Every operator is written with built-in Spark expressions so that Catalyst can
prune columns, push filters into the scan and keep the work inside whole-stage
code generation. Operators never collect, never stop the session and never
know a file path; the ``jobs`` package binds them to tables on disk.
"""

from ledgerlens.schema import TRANSFER_COLUMNS, conform_transfers

__all__ = ["TRANSFER_COLUMNS", "conform_transfers"]
