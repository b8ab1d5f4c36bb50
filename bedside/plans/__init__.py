"""Whole jobs composed from the operators: classification, batch export, backfill."""
