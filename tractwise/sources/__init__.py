"""Sources and sinks: the feed, the lake, the catalog, files, databases and remote services."""
