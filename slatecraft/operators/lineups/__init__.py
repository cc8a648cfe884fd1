"""Analysis of the attempts logged by earlier searches."""
