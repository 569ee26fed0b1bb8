"""Financial statements and subledger reports over the cleansed ledger and catalogs."""
