"""Text stages: documents, sentences, tokens, corpus dictionary, spelling.

Sentence and token rules live in :mod:`revscope.functions.text`. The per-row
stages are narrow projections and ``posexplode`` generators, so they need no
shuffle. Spelling correction is computed once per distinct token, never per
occurrence and never by comparing every token with every word: candidate pairs
come from an equi-join on single-character-deletion keys (a token and a word at
edit distance 1 always share one), and each pair is then confirmed with
``levenshtein``.

Lists are unfolded by the outer generators, whose empty rows are then dropped. For the plain
ones Spark first filters by the list's size, and so builds every list a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.text import (
    NEGATION_PREFIX,
    NEGATORS,
    sentences_of,
    tokens_of,
)

MIN_CORRECTABLE = 4  # shortest token that spelling correction looks at
MAX_CORRECTABLE = 20  # longest token that spelling correction looks at
ELIGIBLE_PATTERN = r"^\p{ASCII}{%d,%d}$" % (MIN_CORRECTABLE, MAX_CORRECTABLE)


def review_documents(df: DataFrame, text_col: str = "review", id_cols=("index", "review_id")) -> DataFrame:
    """Each text as a document with its inclusive character span."""
    n = F.char_length(F.col(text_col))
    return df.select(
        *id_cols,
        F.col(text_col).alias("document"),
        n.alias("n_chars"),
        F.lit(0).alias("begin"),
        (n - 1).alias("end"),
    )


def review_sentences(df: DataFrame, text_col: str = "review", id_cols=("index", "review_id")) -> DataFrame:
    """One row per sentence: the id columns, ``sentence_no`` and ``sentence``."""
    return df.select(
        *id_cols, F.posexplode_outer(sentences_of(F.col(text_col))).alias("sentence_no", "sentence")
    ).where("sentence is not null")


def sentence_tokens(sentences: DataFrame, id_cols=("index", "review_id", "sentence_no")) -> DataFrame:
    """One row per token of each sentence: ``token_no`` and ``token``."""
    return sentences.select(
        *id_cols, F.posexplode_outer(tokens_of(F.col("sentence"))).alias("token_no", "token")
    ).where("token is not null")


def text_tokens(df: DataFrame, text_col: str = "review", keep=()) -> DataFrame:
    """All tokens of a text, in order, as rows (``token``).

    Sentence splitting never cuts or joins a token, so this equals the tokens of
    all its sentences without building the sentences.
    """
    return df.select(*keep, F.explode_outer(tokens_of(F.col(text_col))).alias("token")).where("token is not null")


def corpus_dictionary(tokens: DataFrame, min_count: int = 50) -> DataFrame:
    """Every token seen at least ``min_count`` times, as ``(word, freq)``."""
    return (
        tokens.groupBy(F.col("token").alias("word"))
        .agg(F.count(F.lit(1)).alias("freq"))
        .where(F.col("freq") >= min_count)
    )


def with_one_deleted(w: F.Column) -> F.Column:
    """The word itself, then at place i the word without its character i, counted from 1."""
    dels = F.transform(
        F.sequence(F.lit(1), F.char_length(w)),
        lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substr(w, i + 1)),
    )
    return F.concat(F.array(w), dels)


def deletion_keys(word) -> F.Column:
    """The word itself and each string made by deleting one of its characters."""
    return F.array_distinct(with_one_deleted(F.col(word) if isinstance(word, str) else word))


def eligible(token) -> F.Column:
    t = F.col(token) if isinstance(token, str) else token
    return t.rlike(ELIGIBLE_PATTERN)


def spelling_corrections(tokens: DataFrame, dictionary: DataFrame,
                         token_col: str = "token") -> DataFrame:
    """``(token, corrected)`` for each distinct correctable token that has a fix.

    A token is correctable when it is ASCII, 4 to 20 characters long and not a
    dictionary word. Its fix is the dictionary word at edit distance exactly 1
    with the highest ``freq``, ties to the word first in code-point order.
    """
    words = dictionary.select(F.col("word"), F.col("freq").cast("bigint").alias("freq"))
    candidates = (
        tokens.select(F.col(token_col).alias("token"))
        .where(eligible("token"))
        .distinct()
        .join(words.select(F.col("word").alias("token")), on="token", how="left_anti")
    )
    token_keys = candidates.select("token", F.explode(deletion_keys("token")).alias("key"))
    word_keys = words.select("word", "freq", F.explode(deletion_keys("word")).alias("key"))
    pairs = token_keys.join(word_keys, on="key").where(
        F.levenshtein(F.col("token"), F.col("word")) == 1
    )
    return pairs.groupBy("token").agg(
        F.min(F.struct((-F.col("freq")).alias("neg_freq"), F.col("word"))).alias("best")
    ).select("token", F.col("best.word").alias("corrected"))


def negated_term_counts(sentences: DataFrame, corrections: DataFrame) -> DataFrame:
    """How often each term follows a negator: ``term`` and ``occurrences``.

    Only tokens after a negator, or after a token that is corrected to one, go on to a
    join; those few tokens that mean a negator fit into one small table.
    """
    toks = sentences.select(tokens_of("sentence").alias("_all")).select(
        "_all", F.posexplode_outer("_all").alias("pos", "token")).where("token is not null")
    pairs = toks.select("token", F.get(F.col("_all"), F.col("pos") - 1).alias("prev"))
    plain = corrections.sparkSession.createDataFrame([(n,) for n in NEGATORS], "prev string")
    negating = plain.join(corrections.select(F.col("token").alias("prev")), "prev", "left_anti").union(
        corrections.where(F.col("corrected").isin(*NEGATORS)).select("token"))
    counts = pairs.join(negating, "prev", "left_semi").groupBy("token").agg(F.count(F.lit(1)).alias("_n"))
    term = F.concat(F.lit(NEGATION_PREFIX), F.coalesce("corrected", "token")).alias("term")
    return counts.join(corrections, "token", "left").groupBy(term).agg(F.sum("_n").alias("occurrences"))


def sentence_terms(sentences: DataFrame, corrections: DataFrame, keep=()) -> DataFrame:
    """Corrected, negation-marked terms of each sentence, one row per term.

    Each token row carries its previous token, and both are corrected by an
    equi-join on the token, so no per-sentence regrouping is needed.
    """
    toks = sentences.select(*keep, tokens_of("sentence").alias("_all")).select(
        *keep, "_all", F.posexplode_outer("_all").alias("pos", "token")
    ).where("token is not null").select(*keep, "pos", "token", F.get(F.col("_all"), F.col("pos") - 1).alias("prev"))
    fix = corrections.select(F.col("token").alias("_k"), F.col("corrected").alias("_v"))
    fix_prev = corrections.select(F.col("token").alias("_pk"), F.col("corrected").alias("_pv"))
    toks = (
        toks.join(fix, toks["token"] == fix["_k"], "left")
        .join(fix_prev, toks["prev"] == fix_prev["_pk"], "left")
    )
    tok = F.coalesce(F.col("_v"), F.col("token"))
    prev = F.coalesce(F.col("_pv"), F.col("prev"))
    term = F.when(prev.isin(*NEGATORS), F.concat(F.lit(NEGATION_PREFIX), tok)).otherwise(tok)
    return toks.select(*keep, "pos", term.alias("term"))
