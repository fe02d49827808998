"""Sources and sinks: input tables, log files, topics and target tables."""
