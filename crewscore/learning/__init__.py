"""MLlib models for prioritizing coaching and follow-up."""
