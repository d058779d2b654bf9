"""Incremental loads of the claim-line feed."""
