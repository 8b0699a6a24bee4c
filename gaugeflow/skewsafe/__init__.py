"""Exact window, join and graph operations that scale under heavy key skew.

This package is domain-agnostic and contains no sensor-specific logic.
"""
