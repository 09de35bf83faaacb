"""Approximate aggregations using bounded-size sketches, for when exact computation is too expensive."""
