"""Free-text region names to classifier codes.

Two passes, both equi-joins on small distinct-name tables:

1. exact: the name equals a classifier name; when one name is given to
   several codes, the classifier line written last wins;
2. token: for names with no exact match, one token is chosen from the name
   (split on single spaces, tokens trimmed of Unicode white space, only
   tokens longer than 2 characters, the last if more than 3 remain, else
   the first) and the lowest code whose name contains it literally wins.

Containment is found without a cross or nested-loop join: classifier names
are indexed by their 3-character substrings, a token is joined on its first
three characters, and the candidates are then checked with ``contains``.
Both sides are distinct names, so the join is small whatever the size of
the fact rows; the final join back to the rows is an ordinary equi-join
that adaptive execution broadcasts when the mapping is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiolab.functions.text import unicode_trim

MIN_TOKEN_LENGTH = 3
MAX_TOKENS_FOR_FIRST = 3


def name_token(name: Column) -> Column:
    """The token a name is matched by, or ``NULL`` when it has none."""
    tokens = F.filter(
        F.transform(F.split(name, " "), unicode_trim),
        lambda t: F.length(t) >= MIN_TOKEN_LENGTH,
    )
    return (
        F.when(F.size(tokens) > MAX_TOKENS_FOR_FIRST, F.element_at(tokens, -1))
        .when(F.size(tokens) >= 1, F.element_at(tokens, 1))
    )


def exact_codes(classifier: DataFrame) -> DataFrame:
    """``regname -> okato`` with the last classifier line winning per name."""
    return classifier.groupBy("regname").agg(
        F.max_by("okato_code", "line_no").alias("exact_code")
    )


def _trigrams(text: Column) -> Column:
    n = F.length(text) - F.lit(MIN_TOKEN_LENGTH - 1)
    return F.when(
        n >= 1,
        F.array_distinct(
            F.transform(F.sequence(F.lit(1), n), lambda i: F.substring(text, i, MIN_TOKEN_LENGTH))
        ),
    ).otherwise(F.array().cast("array<string>"))


def token_candidates(tokens: DataFrame, classifier: DataFrame) -> DataFrame:
    """For each distinct ``token``: lowest containing code and candidate count.

    ``tokens`` has a ``token`` column.  Returns ``token, token_code,
    n_candidates``; tokens contained in no name are absent.
    """
    index = classifier.select(
        "okato_code", "regname", F.explode(_trigrams(F.col("regname"))).alias("gram")
    )
    probe = tokens.select("token").distinct().withColumn(
        "gram", F.substring("token", 1, MIN_TOKEN_LENGTH)
    )
    matches = probe.join(index, "gram").filter(F.col("regname").contains(F.col("token")))
    return matches.groupBy("token").agg(
        F.min("okato_code").alias("token_code"),
        F.count_distinct("okato_code").alias("n_candidates"),
    )


def resolve_names(rows: DataFrame, classifier: DataFrame, name_col: str = "region") -> DataFrame:
    """Add ``okato`` (INT) and ``match_kind`` (``exact``/``token``/NULL).

    ``classifier`` has ``line_no, okato_code, regname``.  Rows whose name
    resolves neither way keep ``okato`` and ``match_kind`` ``NULL``; callers
    drop them.
    """
    names = rows.select(F.col(name_col).alias("regname")).distinct()
    exact = names.join(exact_codes(classifier), "regname", "left")
    with_token = exact.withColumn(
        "token", F.when(F.col("exact_code").isNull(), name_token(F.col("regname")))
    )
    candidates = token_candidates(with_token.filter(F.col("token").isNotNull()), classifier)
    mapping = with_token.join(candidates, "token", "left").select(
        F.col("regname").alias("_name"),
        F.coalesce("exact_code", "token_code").cast("int").alias("okato"),
        F.when(F.col("exact_code").isNotNull(), F.lit("exact"))
        .when(F.col("token_code").isNotNull(), F.lit("token")).alias("match_kind"),
    )
    return rows.join(mapping, rows[name_col] == mapping["_name"], "left").drop("_name")


def unresolved_report(rows: DataFrame, classifier: DataFrame, keys: list[str], name_col: str = "region") -> DataFrame:
    """Names with no exact classifier match and how the token pass treats them.

    One row per distinct ``keys + [name_col]``: ``token`` (``NULL`` if the
    name has none), ``okato`` (lowest code containing the token, or
    ``NULL``), ``n_candidates`` (0 when none) and ``n_rows``.
    """
    counted = rows.groupBy(*keys, name_col).agg(F.count(F.lit(1)).alias("n_rows"))
    exact = exact_codes(classifier).withColumnRenamed("regname", name_col)
    missing = counted.join(exact, name_col, "left_anti").withColumn(
        "token", name_token(F.col(name_col))
    )
    candidates = token_candidates(missing.filter(F.col("token").isNotNull()), classifier)
    return missing.join(candidates, "token", "left").select(
        *keys,
        name_col,
        "token",
        F.col("token_code").cast("int").alias("okato"),
        F.coalesce(F.col("n_candidates").cast("int"), F.lit(0)).alias("n_candidates"),
        "n_rows",
    )
