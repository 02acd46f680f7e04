"""Restartable streaming jobs of the lake."""
