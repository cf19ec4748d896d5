"""ledgerline: PySpark jobs that turn POS and board-assembly exports into analysis-ready data.

Subpackages: ``plans`` (end-to-end jobs taking a session and an export folder),
``operators`` (reusable DataFrame operators), ``functions`` (column expressions),
``sources`` (readers and writers), ``streaming`` (Structured Streaming jobs).
"""
