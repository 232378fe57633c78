"""DataFrame operators: checks, line handling, ordering, intake, drafts, reports."""
