"""The follow graph and the algorithms that run on it."""
