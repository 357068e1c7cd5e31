"""Health monitoring for the API calls that supply data to all other domains."""
