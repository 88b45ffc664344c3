"""Billing audits on Spark: detect under-billing in e-commerce orders."""

from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.session import build_session

__all__ = ["DEFAULT_POLICY", "AuditPolicy", "build_session"]
