"""DataFrame-to-DataFrame operators over offers, tickets and requests."""
