"""Skew-tolerant DataFrame operators that distribute hot keys and return exact results."""
