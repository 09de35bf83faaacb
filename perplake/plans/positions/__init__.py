"""Point-in-time position snapshots, mark-to-market valuations and funding."""
