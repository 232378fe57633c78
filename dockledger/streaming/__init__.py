"""Structured Streaming jobs: live draft sessions, the streaming ledger append, workbook intake."""
