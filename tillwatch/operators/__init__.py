"""Audits and analyses implemented as DataFrame transformations."""
