"""Reading the feeds and writing results."""
