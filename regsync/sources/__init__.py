"""Readers and writers: the catalog, the ledger, registry exports and run outputs."""
