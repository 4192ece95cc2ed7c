"""Data sources: landed response files, exported snapshots and warehouse tables."""
