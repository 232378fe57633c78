"""Sources and sinks: input tables, catalogs, the ledger store, attachments, workbooks."""
