"""Custom DataFrame operators that handle data skew by avoiding processing an entire key in a single task."""
