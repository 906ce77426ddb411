"""DataFrame operators over the transfer log."""
