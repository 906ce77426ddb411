"""Readers for the transfer log and its companion tables."""
