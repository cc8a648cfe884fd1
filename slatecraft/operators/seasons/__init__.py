"""Game logs: scored starts, opposing starters, completeness checks and statistics."""
