"""Sources and sinks: table loading, the change-log scan and inbox delivery."""
