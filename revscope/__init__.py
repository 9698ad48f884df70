"""revscope: a PySpark engine for analysing raw product-review dumps at scale.

The package parses and validates delimited review lines, measures each product's
approval, labels review text with sentiment, learns and evaluates simple text
models, and keeps keyed review tables current through versioned upserts.

Layout
------
functions   column expressions: lenient casts, text splitting and tokenising
sources     line scans, versioned snapshot tables, CSV export
operators   DataFrame-to-DataFrame building blocks (parse, approval, merge, text, ...)
plans       end-to-end jobs, one function per named query, taking (spark, data_dir)
streaming   Structured Streaming versions of the ingest and maintenance jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
