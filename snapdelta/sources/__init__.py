"""Readers that turn landed inputs into the typed datasets the operators use."""
