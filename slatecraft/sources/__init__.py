"""Input tables, extraction from page snapshots, and tables persisted by jobs."""
