"""Table and report sinks for any file system that Spark supports."""
