"""Helpers that build test input and compare results."""
