"""Utilities for running jobs reliably on a cluster: shared scratch space, skew-resistant joins and ranking."""
