"""Data sources and sinks: table folders, the crawl log, message topics and databases."""
