"""Customer dimensions built from two silver sources (profiles and contacts) and from table snapshots."""
