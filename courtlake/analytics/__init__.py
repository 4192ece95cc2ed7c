"""Player, team and referee reports computed from the silver tables."""
