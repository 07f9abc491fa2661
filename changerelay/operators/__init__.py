"""DataFrame-to-DataFrame operators of the replication jobs."""
