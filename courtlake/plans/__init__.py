"""Batch jobs that write to the warehouse: ingestion, silver maintenance and gold builds."""
