"""Sources and sinks: stored tables, raw text, the live feed, reports and the catalog."""
