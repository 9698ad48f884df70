"""DataFrame-to-DataFrame building blocks: parse, approval, merge, text, sentiment,
learning and reports."""
