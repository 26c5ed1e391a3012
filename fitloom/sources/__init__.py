"""Readers and writers. Readers use explicit schemas; writers never overwrite or delete existing data."""
