"""Market sizing and lead scoring over a national company registry, on Apache Spark."""
