"""Structured Streaming jobs: the auction, candidate matching and impression
billing on arriving rows, with durable state that survives restarts."""
