"""Skew-resistant joins, window functions and iterative algorithms."""
