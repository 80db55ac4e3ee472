"""Readers of landed responses and writers of the study's stored tables."""
