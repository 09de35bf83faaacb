"""Skew-resistant relational operators that Spark lacks, composed from its built-in operators."""
