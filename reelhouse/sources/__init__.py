"""Readers for the landing area, the lookup log and the refresh schedule."""
