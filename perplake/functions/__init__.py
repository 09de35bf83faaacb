"""Column expression helpers. They take column names and compile to built-in Spark SQL, with no Python UDFs."""
