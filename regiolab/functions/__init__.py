"""Scalar column functions shared by the sources and operators."""
