"""Readers and writers: JSON offer files, CSV dimensions, JSON Lines tickets."""
