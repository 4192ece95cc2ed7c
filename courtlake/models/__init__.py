"""Rating, scouting and forecasting models trained on the silver tables."""
