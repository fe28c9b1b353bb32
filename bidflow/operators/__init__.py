"""DataFrame -> DataFrame operators of the auction service."""
