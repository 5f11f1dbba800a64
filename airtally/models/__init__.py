"""Models trained on airplay: station formats, recommendations, forecasts and entity resolution."""
