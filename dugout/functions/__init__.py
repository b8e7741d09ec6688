"""Outcome-code sets and column builders shared by the operators."""
