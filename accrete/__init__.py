"""Data modelling on Spark: incrementally loaded cumulative tables and the analytics built on them.

``functions``  Column expression builders.
``operators``  Domain-agnostic DataFrame transformations.
``sources``    Raw input readers and table storage.
``plans``      Batch jobs, one module per domain.
``streaming``  Structured Streaming jobs.
``llm``        Optional text corpus preprocessing for LLM training.
"""

__version__ = "0.1.0"
