"""Train, apply and evaluate classifiers, and count words on file streams, with PySpark."""

__version__ = "0.1.0"
