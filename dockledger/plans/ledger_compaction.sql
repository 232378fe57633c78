SELECT * FROM ledger_entries
