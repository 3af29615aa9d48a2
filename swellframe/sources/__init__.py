"""Readers and writers for raw responses, weather files, the archive and stored tables."""
