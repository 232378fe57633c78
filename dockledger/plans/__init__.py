"""Jobs that write: intake batches, incremental intake, migrations and round trips."""
