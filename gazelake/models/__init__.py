"""Resampling tests and fitted models."""
