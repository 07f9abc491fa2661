"""changerelay: change-log replication and reconciliation as Spark jobs.

Branch databases keep an outbox of row changes.  The jobs in this package pick
each company's next batch of pending changes, compact it, encode it as JSON,
ingest received batches idempotently into a central log with a run log and an
audit trail, reconcile delivery status between source and centre, and adapt
each link's batch size from its telemetry -- for every company and link in one
distributed pass.
"""

__version__ = "0.1.0"
