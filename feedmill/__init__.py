"""Feedmill: Spark jobs that parse captured microblog responses into tables and analyse them."""

__version__ = "0.1.0"
