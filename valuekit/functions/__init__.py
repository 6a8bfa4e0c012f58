"""Scalar column expressions and text helpers."""
