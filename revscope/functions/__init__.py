"""Column expressions shared by the operators (all built-in Spark SQL, JVM-side)."""

from revscope.functions.lenient import (
    bool_valid,
    bool_value,
    double_valid,
    double_value,
    int_valid,
    int_value,
    long_value,
)
from revscope.functions.text import (
    first_sentence,
    lower_chars,
    negated_terms,
    sentences_of,
    tokens_of,
)

__all__ = [
    "bool_valid", "bool_value", "double_valid", "double_value", "int_valid",
    "int_value", "long_value", "first_sentence", "lower_chars", "negated_terms", "sentences_of",
    "tokens_of",
]
