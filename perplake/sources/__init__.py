"""Readers for raw feeds, landed responses and paginated remote collections. All schemas are explicit, never inferred."""
