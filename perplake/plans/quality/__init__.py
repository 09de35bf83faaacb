"""Data quality audits and cross-feed reconciliations."""
