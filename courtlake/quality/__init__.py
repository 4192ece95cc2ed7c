"""Data quality checks for missing, inconsistent or implausible data in the feed and silver."""
