"""Sources and sinks: stored tables, raw responses, landing, the grid API."""
